"""Near duplicates, search, packing, piece codec and learned scores against brute force and held-out rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from salesgrid.llm.components import connected_components
from salesgrid.llm.packing import WordTokenizer, best_two_fit, pack_documents
from salesgrid.llm.passage_attention import score_quality_by_attention
from salesgrid.llm.piece_codec import PieceCodec, PieceDecoder, decode, encode, encode_and_check, read_model
from salesgrid.llm.simhash import index_positions, keep_one_of_each_group, links_of_entries, near_links
from salesgrid.llm.topk_search import nearest_by_inner_product
from salesgrid.llm.toxicity import BlockMaxIndex, score_toxicity, terms_of


def groups_of(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_connected_components(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "node bigint, other bigint"))
    nodes = {n for link in links for n in link if link[0] != link[1]}
    assert {r.node: r.component for r in found.collect()} == groups_of(nodes, [x for x in links if x[0] != x[1]])


@pytest.mark.parametrize("shared", [1, 3, 4, 6])
def test_index_covers_all_position_sets(shared):
    from itertools import combinations

    chosen = [set(c) for c in index_positions(shared)]
    assert all(any(c <= set(s) for c in chosen) for s in combinations(range(8), shared))


def test_near_links_match_brute_force(spark, monkeypatch):
    import salesgrid.llm.simhash as module

    def bits_apart(a, b):
        return ((a ^ b) % 2**64).bit_count()

    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(40)]
    unsigned = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(6))) for c in centres for _ in range(8)}
    unsigned |= {c ^ 1 << 63 for c in centres}  # the sign bit of the stored number differs
    values = sorted(v - 2**64 if v >> 63 else v for v in unsigned)
    pairs = [(a, b) for i, a in enumerate(values) for b in values[i + 1:] if bits_apart(a, b) <= 4]
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    for rows in (20_000, 3):  # whole entries, and entries cut into blocks
        monkeypatch.setattr(module, "ENTRY_ROWS", rows)
        links = [tuple(r) for r in near_links(frame, 4).collect()]
        assert all(bits_apart(a, b) <= 4 for a, b in links)
        assert groups_of(values, links) == groups_of(values, pairs)


def test_large_entries_give_a_forest():
    values = np.arange(64, dtype=np.int64)  # all within six bits, linked in many ways
    links = links_of_entries(np.zeros(64, np.int64), values, 4)
    assert len(links) == 63 and len(set(groups_of(range(64), links.tolist()).values())) == 1


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e"), (1, "A B c d e"), (2, None), (5, ""), (4, "quite another text with words"), (4, "quite another text with words")]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, (300, 9)) / 4
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(300, None), (310, []), (320, [float("nan")] * 9), (330, [None] * 9), (340, [1.0, 2.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = nearest_by_inner_product(frame, F.col("vec_id") % 10 == 0, k=5, scale=4)
    whole = np.floor(vectors * 4).astype(int)
    expected = {(q, rank + 1, int(i), int(s)) for q in range(0, 300, 10)
                for rank, (s, i) in enumerate(sorted(((whole[i] @ whole[q], i) for i in range(300) if i != q), key=lambda x: (-x[0], x[1]))[:5])}
    assert {tuple(r) for r in found.collect()} == expected


def test_block_max_index_is_exact():
    rng = np.random.default_rng(4)
    dense = rng.random((700, 30)) * (rng.random((700, 30)) < 0.1)
    index = BlockMaxIndex([(np.flatnonzero(v), v[v > 0]) for v in dense], 30)
    asked = [(np.flatnonzero(v), v[v > 0]) for v in dense[:50]]
    for i, (v, (_, cosine), (others, _)) in enumerate(zip(dense, index.nearest(asked, 15), index.nearest(asked, 15, list(range(50))))):
        scores = dense @ v
        assert np.allclose(cosine, np.sort(scores[scores > 0])[::-1][:15])
        assert i not in others


def test_forms_of_a_word_are_one_term():
    assert terms_of("Mudgoblins, mudgoblin!\tÉté") == ["mudgob", "mudgob", "Été"] and terms_of(None) == terms_of(" .") == []


def test_rare_terms_find_toxic_texts(spark):
    # made-up words; each insult stands in three examples only
    insults = ["grumblefink", "snortwaddle", "mudgoblin", "dungwhistle"]
    texts = [f"you {insults[i % 4]} went home {i}" if i < 12 else f"they went home with bread {i}" for i in range(60)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i < 12)) for i in range(60)], "doc_id bigint, toxic int")
    new = spark.createDataFrame([(100 + i, f"a {w} again") for i, w in enumerate(insults)] + [(200, "bread again")], "doc_id bigint, text string")
    scores = {r.doc_id: r.score for r in score_toxicity(documents.union(new), labels).collect() if r.doc_id >= 100}
    assert min(scores[100 + i] for i in range(4)) > 0.3 > scores[200]


def first_fit_decreasing(lengths, most):
    gaps = []
    for n in sorted(lengths, reverse=True):
        at = next((i for i, gap in enumerate(gaps) if gap >= n), None)
        if at is None:
            gaps.append(most - n)
        else:
            gaps[at] -= n
    return len(gaps)


def test_two_fit_fills_sequences():
    lengths = np.random.default_rng(5).integers(1, 101, 2000)
    sequence, offset = best_two_fit(lengths, 100)
    filled = np.bincount(sequence, lengths)
    assert filled.max() <= 100 and len(filled) <= first_fit_decreasing(lengths, 100)
    order = np.lexsort((offset, sequence))
    follows = np.append(0, (offset + lengths)[order][:-1])
    assert np.all((offset[order] == follows) | (offset[order] == 0))


def test_packing_loses_no_token(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["one two three " * 40, None, "", "Über <|endoftext|> it's 12 x\x1cy", "ΑΣ Σ"]
    with open(file, encoding="utf-8") as text:
        tokenizer = WordTokenizer(text.read())
    for text in filter(None, texts):
        assert np.frombuffer(tokenizer.encode(text), "<u4").tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
    rows = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), file, most=50).collect()
    totals = {i: sum(r.length for r in rows if r.doc_id == i) for i in range(len(texts))}
    assert totals == {i: len(tokenizer.encode(t or "")) // 4 + 1 for i, t in enumerate(texts)}


def test_piece_codec_equals_the_library():
    from sentencepiece import SentencePieceProcessor

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    codec, library, rng = PieceCodec(model), SentencePieceProcessor(model_proto=model), random.Random(6)
    texts = ["", " ", "a  b ", "\n\n", "日本語", "a" * 500, "ab" * 300, "".join(rng.choices("etaoin shr.\n#1é", k=3000))]
    for text in texts:
        ids = np.frombuffer(codec.encode(text), np.int32).tolist()
        assert ids == library.encode(text)
        assert PieceDecoder(model).decode(pa.array([None, ids, ids], pa.list_(pa.int32()))) == [None, text, text]


def test_encoding_and_check_agree_with_the_single_steps(spark):
    model = read_model(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [None, "", " a  b ", "one two", "日本語\n", "\u2581 stands for a space"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    single = rows.select("text", encode(F.col("text"), model).alias("ids")).select("text", "ids", decode(F.col("ids"), model).alias("back"))
    both = rows.select("text", encode_and_check(F.col("text"), model).alias("e")).select("text", "e.*").collect()
    assert {(r.text, str(r.piece_ids), r.restored) for r in both} == {(r.text, str(r.ids), r.back == r.text) for r in single.collect()}
    assert [r.text for r in both if not r.restored] == texts[-1:]


@pytest.mark.parametrize("score, label", [(score_toxicity, "toxic"), (score_quality_by_attention, "quality")])
def test_held_out_accuracy(spark, score, label):
    folder = data_dir("sf0.1")
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    judged = score(documents, labels).join(labels, "doc_id").filter(F.col("held_out") & F.col(label).isNotNull())
    right = judged.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert right > 0.95
    nothing = score(documents.limit(3), labels.limit(0)).collect()
    assert len(nothing) == 3 and all(0 <= r.score <= 1 for r in nothing)
