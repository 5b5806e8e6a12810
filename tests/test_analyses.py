"""Analyses checked against plain Python or the dense fact, on small made-up rows and the odd tables."""

from __future__ import annotations

from conftest import data_dir, d, make_inputs, quote, rep

from salesgrid import queries as Q
from salesgrid.operators import analytics, measures
from salesgrid.operators.acceptance_model import quote_features, quotes_as_issued, with_rep_record


def test_reps_rank_like_a_sorted_list_with_ties(spark):
    values = [0.0, 0.0, 0.0, 0.501, 0.509, 0.509, 1.2, -0.3, 7.0, None]
    rows = [(i, d("2025-03-01"), 0, v) for i, v in enumerate(values)]
    card = spark.createDataFrame(rows, "rep_id bigint, month_start_date date, termination_repress int, attainment double")
    reps = make_inputs(spark, reps=[rep(i) for i in range(len(values))]).reps
    found = {r.rep_id: (r.attainment_rank, r.reps_ranked) for r in analytics.rep_rank_within_branch(card, reps).collect()}
    ranked = [v for v in values if v is not None]
    assert found == {i: (1 + sum(w > v for w in ranked), len(ranked)) for i, v in enumerate(values) if v is not None}


def test_later_snapshots_do_not_reach_a_quotes_features(spark):
    first = quote(1, "2025-03-10", amount=100, extracted="2025-03-11 02:00:00")
    revised = quote(1, "2025-03-10", accepted="2025-04-02", amount=900, margin=1, extracted="2025-04-03 02:00:00")

    def features(rows):
        i = make_inputs(spark, quotes=rows)
        return quote_features(quotes_as_issued(i.quotes), i.customers, i.reps).first().asDict()

    before, after = features([first]), features([revised, first])
    assert (before.pop("label"), after.pop("label")) == (0.0, 1.0)
    assert before == after


def test_rep_record_counts_only_settled_outcomes(spark):
    rows = [(1, d("2025-01-01"), 1.0), (1, d("2025-03-02"), 1.0), (1, d("2025-03-03"), 0.0), (2, d("2025-01-01"), 0.0), (None, None, 0.0)]
    found = with_rep_record(spark.createDataFrame(rows, "rep_id bigint, issued_date date, label double")).collect()
    record = {(r.rep_id, r.issued_date): r.rep_record for r in found}
    assert len(found) == len(rows)
    assert record[1, d("2025-03-02")] == 0  # the first outcome settles on this day, and counts from the next
    assert record[1, d("2025-03-03")] == (1 - 1 * 0.5) / (1 + 20)
    assert record[None, None] == 0


def test_measures_by_region_equal_those_over_the_dense_fact(spark):
    for chosen in (None, [1, 2]):
        m = Q._model(spark, data_dir("odd"))
        expected = measures.region_matrix(m.measures_fact, m.inputs.branches, m.settings, chosen)
        found = Q.evaluate_measures_matrix(spark, data_dir("odd"), chosen)
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
