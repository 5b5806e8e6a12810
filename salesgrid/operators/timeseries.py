"""Dense period facts: every active series times every calendar period, zero-filled, with
prior-period and trailing-window comparison columns.

Plan, in three exchanges from the daily fact's final aggregate:

1. ``repartition(n, KEYS)`` sends every daily row of a series to one task. After the daily
   aggregation a series has at most one row per calendar day, so no task can be overloaded by a
   hot rep, branch or customer: the partitioning is by the whole series key.
2. Period sums and one row per series with the list of its sums are then computed without another
   exchange, since hash partitioning on ``KEYS`` already clusters both groupings. The list holds at
   most one entry per calendar period, a bound set by the calendar, not by the data.
3. The grid is laid out from these rows some thousand series at a time, as numpy arrays of series
   by periods, whose running sums give every comparison column. So a task never sorts or holds the
   dense rows, which are many times larger than what they are made of.

No cross join and no grid-to-activity join are needed. What depends on the rep and period, such as goal
flags, is joined to the rows of the series as one list per rep, before the grid is made.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from salesgrid.config import COMPARED, DEFAULT, KEYS, MEASURES, Settings
from salesgrid.functions import dates as D
from salesgrid.functions.ratios import cents
from salesgrid.operators.calendar import month_list, week_list
from salesgrid.schemas import FACT_MONEY, TOTAL_MONEY
from salesgrid.session import shuffle_partitions


@dataclass(frozen=True)
class Grain:
    """How a dense fact cuts time: the period column, how a date maps to it, and column suffixes."""

    period_col: str
    to_period: object  # Column -> Column
    prior_suffix: str
    last3_suffix: str
    last12_suffix: str


MONTH = Grain("month_start_date", D.month_start, "_prior_month", "_last3months", "_last12months")
WEEK = Grain("week_start_date", D.week_start, "_prior_week", "_last3weeks", "_last12weeks")
#: A series becomes one row per period, so a grid has the usual shuffle partitions once for every so many periods.
PERIODS_A_PARTITION = 12
#: Dense rows that are laid out at a time.
GRID_ROWS = 50_000


def _typed(measure: str, value: Column, money=FACT_MONEY) -> Column:
    return value.cast("long") if measure.endswith("_count") else value.cast(money)


def _zero(measure: str, money=FACT_MONEY) -> Column:
    return _typed(measure, F.lit(0), money)


def in_calendar(daily: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Daily rows dated inside the calendar; NULL dates and days outside drop out here."""
    return daily.where(F.col("activity_date").between(F.lit(settings.calendar_start), F.lit(settings.calendar_end)))


def grid_partitions(spark: SparkSession, periods: int) -> int:
    """Tasks for a grid of so many periods: the usual shuffle partitions, more for a longer calendar."""
    return shuffle_partitions(spark) * -(-periods // PERIODS_A_PARTITION)


def series_periods(daily: DataFrame, grain: Grain, settings: Settings = DEFAULT, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """One row per active series with ``sums``: a list of its periods with activity and their sums, money in cents.

    Sums skip NULLs; a period whose sum is NULL counts as 0.
    """
    period = grain.to_period(F.col("activity_date")).alias(grain.period_col)

    def total(m: str) -> Column:
        return F.coalesce(F.sum(F.col(m) if m.endswith("_count") else cents(F.col(m))), F.lit(0)).cast("long").alias(m)

    periods = month_list(settings) if grain is MONTH else week_list(settings)
    sparse = (
        in_calendar(daily, settings)
        .select(*KEYS, "activity_date", *measures)
        .repartition(grid_partitions(daily.sparkSession, len(periods)), *KEYS)
        .groupBy(*KEYS, period)
        .agg(*[total(m) for m in measures])
    )
    return sparse.groupBy(*KEYS).agg(F.collect_list(F.struct(grain.period_col, *measures)).alias("sums"))


def _by_period(sums: DataFrame, keys: list[str], grain: Grain) -> DataFrame:
    entry = F.struct(F.col(grain.period_col), F.struct(*MEASURES))
    return sums.groupBy(*keys).agg(F.map_from_entries(F.collect_list(entry)).alias("by_period"))


def _compared(grain: Grain, measures: tuple[str, ...]) -> list[tuple[str, str, int]]:
    """Comparison columns of a dense fact: name, measure, and how many earlier periods are summed."""
    shown = [m for m in COMPARED if m in measures]
    found = [(m + grain.prior_suffix, m, 1) for m in shown] + [(m + grain.last3_suffix, m, 3) for m in shown]
    return found + [(m + grain.last12_suffix, m, 12) for m in shown if m == "booked_sales_dollars"]


def dense_from_series(
    series: DataFrame, grain: Grain, periods: list[date], keep: list[str] | None = None, listed: list[str] | None = None,
    measures: tuple[str, ...] = MEASURES,
) -> DataFrame:
    """Lay each series out over the calendar's periods, with the comparison columns.

    Series are matched to their sums on all five keys by equality, so a series with a NULL key has
    all-zero measures. ``keep`` names extra series-level columns to carry along, ``listed`` those that hold a
    list with one value for each of ``periods``.
    """
    keep, listed = keep or [], listed or []
    known = F.lit(True)
    for k in KEYS:
        known = known & F.col(k).isNotNull()
    rows = series.select(*KEYS, *keep, *listed, F.when(known, F.col("sums")).alias("sums"))
    compared = _compared(grain, measures)
    types = [(m, m) for m in measures] + [(name, m) for name, m, _ in compared]
    schema = StructType([
        *[rows.schema[k] for k in KEYS],
        StructField(grain.period_col, DateType()),
        *[StructField(name, LongType() if m.endswith("_count") else FACT_MONEY) for name, m in types],
        *[rows.schema[k] for k in keep],
        *[StructField(k, rows.schema[k].dataType.elementType) for k in listed],
    ])
    return rows.mapInArrow(_grid_maker(grain.period_col, periods, measures, compared, keep, listed), schema)


def _money(amounts: np.ndarray) -> pa.Array:
    """Cents as decimals with two places: 128-bit numbers whose upper half repeats the sign."""
    words = np.stack([amounts, amounts >> 63], axis=1)
    return pa.Array.from_buffers(pa.decimal128(FACT_MONEY.precision, FACT_MONEY.scale), len(amounts), [None, pa.py_buffer(words)])


def _grid_maker(
    period_col: str, periods: list[date], measures: tuple[str, ...], compared: list[tuple[str, str, int]], keep: list[str], listed: list[str],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    days = np.array(periods, "datetime64[D]")
    width = len(days)

    def grid(series: pa.RecordBatch) -> pa.RecordBatch:
        n = series.num_rows
        repeated = pa.array(np.repeat(np.arange(n), width))
        sums = series.column("sums")
        found = sums.flatten()
        row = np.repeat(np.arange(n), pc.fill_null(pc.list_value_length(sums), 0).to_numpy())
        place = np.searchsorted(days, found.field(period_col).to_numpy(zero_copy_only=False).astype("datetime64[D]"))
        values, before = {}, {}
        for m in measures:
            values[m] = np.zeros((n, width), "int64")
            values[m][row, place] = found.field(m).to_numpy()
            before[m] = np.zeros((n, width + 1), "int64")  # sum of all earlier periods
            np.cumsum(values[m], axis=1, out=before[m][:, 1:])

        def column(m: str, cells: np.ndarray) -> pa.Array:
            return pa.array(cells.ravel()) if m.endswith("_count") else _money(cells.ravel())

        columns = {k: series.column(k).take(repeated) for k in KEYS}
        columns[period_col] = pa.array(np.tile(days, n))
        columns |= {m: column(m, values[m]) for m in measures}
        for name, m, earlier in compared:
            start = np.maximum(np.arange(width) - earlier, 0)
            columns[name] = column(m, before[m][:, :-1] - before[m][:, start])
        columns |= {k: series.column(k).take(repeated) for k in keep}
        columns |= {k: series.column(k).flatten() for k in listed}
        return pa.RecordBatch.from_arrays([*columns.values()], [*columns])

    def grids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, GRID_ROWS // width)
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                yield grid(batch.slice(at, step))

    return grids


def _comparisons(keys: list[str], grain: Grain, money=FACT_MONEY) -> list[Column]:
    """Prior-period and trailing columns over the dense rows of each combination of ``keys``."""
    w = Window.partitionBy(*keys).orderBy(grain.period_col)

    def trailing(m: str, periods: int) -> Column:
        return _typed(m, F.coalesce(F.sum(m).over(w.rowsBetween(-periods, -1)), _zero(m, money)), money)

    return [
        *[F.coalesce(F.lag(m, 1).over(w), _zero(m, money)).alias(m + grain.prior_suffix) for m in COMPARED],
        *[trailing(m, 3).alias(m + grain.last3_suffix) for m in COMPARED],
        trailing("booked_sales_dollars", 12).alias("booked_sales_dollars" + grain.last12_suffix),
    ]


def dense_totals(events: DataFrame, by: list[str], grain: Grain = MONTH, settings: Settings = DEFAULT) -> DataFrame:
    """The dense fact summed over all series that agree in the ``by`` columns.

    Prior-period and trailing values are sums as well, so events are summed to ``by`` and period first and the
    grid is made of those few rows instead of every series. A series with a NULL key adds zeros, but still
    makes its ``by`` values appear.
    """
    p, periods = grain.period_col, month_list(settings) if grain is MONTH else week_list(settings)
    all_keys = F.lit(True)
    for k in KEYS:
        all_keys = all_keys & F.col(k).isNotNull()
    sums = in_calendar(events, settings).groupBy(*by, grain.to_period(F.col("activity_date")).alias(p)).agg(
        *[F.sum(F.when(all_keys, F.col(m))).alias(m) for m in MEASURES]
    )
    grid = _by_period(sums, by, grain).select(*by, F.explode(F.array(*[F.lit(d) for d in periods])).alias(p), "by_period")
    values = [F.coalesce(_typed(m, F.col("by_period")[F.col(p)][m], TOTAL_MONEY), _zero(m, TOTAL_MONEY)).alias(m) for m in MEASURES]
    return grid.select(*by, p, *values).select(*by, p, *MEASURES, *_comparisons(by, grain, TOTAL_MONEY))


def one_month(events: DataFrame, month: date, settings: Settings = DEFAULT) -> DataFrame:
    """The dense monthly fact's rows of one month, from events or daily rows.

    Each column is a sum over the months it covers, so one aggregation per series gives the row without a grid.
    """
    ago = F.months_between(F.lit(month), D.month_start(F.col("activity_date"))).cast("int")
    known = F.lit(True)
    for k in KEYS:
        known = known & F.col(k).isNotNull()

    def within(m: str, first: int, last: int) -> Column:
        return F.coalesce(_typed(m, F.sum(F.when(known & F.col("_ago").between(first, last), F.col(m)))), _zero(m))

    return in_calendar(events, settings).withColumn("_ago", ago).groupBy(*KEYS).agg(
        F.lit(month).alias(MONTH.period_col),
        *[within(m, 0, 0).alias(m) for m in MEASURES],
        *[within(m, 1, 1).alias(m + MONTH.prior_suffix) for m in COMPARED],
        *[within(m, 1, 3).alias(m + MONTH.last3_suffix) for m in COMPARED],
        within("booked_sales_dollars", 1, 12).alias("booked_sales_dollars" + MONTH.last12_suffix),
    )


def dense_monthly(daily: DataFrame, settings: Settings = DEFAULT, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Every active series times every calendar month, without the goal flag."""
    return dense_from_series(series_periods(daily, MONTH, settings, measures), MONTH, month_list(settings), measures=measures)


def with_rep_months(series: DataFrame, rep_months: DataFrame, settings: Settings, name: str, **absent: Column) -> DataFrame:
    """Add to each series the list ``name`` of its rep's values in every calendar month.

    ``rep_months`` has at most one row per rep and month. ``absent`` names the values to list, each with what it is
    where there is no row. Series are far fewer than dense rows, so they are what is joined.
    """
    none = F.struct(*[value.alias(c) for c, value in absent.items()])
    found = F.struct(*[F.coalesce(F.col(c), value).alias(c) for c, value in absent.items()])
    months = F.array(*[F.lit(m) for m in month_list(settings)])
    by_rep = (
        rep_months.where(F.col("rep_id").isNotNull() & F.col("month_start_date").isin(month_list(settings)))
        .groupBy("rep_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("month_start_date", found))).alias("_by_month"))
        .select("rep_id", F.transform(months, lambda m: F.coalesce(F.col("_by_month")[m], none)).alias(name))
    )
    return series.join(by_rep, "rep_id", "left").withColumn(name, F.coalesce(name, F.array_repeat(none, len(month_list(settings)))))


def goal_months(goals: DataFrame) -> DataFrame:
    """Distinct (rep, month) pairs that have any goal row, even a NULL or zero goal."""
    return (
        goals.where(F.col("rep_id").isNotNull() & F.col("month_start_date").isNotNull())
        .select("rep_id", "month_start_date")
        .distinct()
        .withColumn("has_monthly_goal_flag", F.lit(1))
    )


def _with_goal_flag(series: DataFrame, goals: DataFrame, settings: Settings, keep: list[str] | None = None) -> DataFrame:
    """The dense months of ``series`` with ``has_monthly_goal_flag``: 1 when a goal row exists for the rep and month."""
    flagged = with_rep_months(series, goal_months(goals), settings, "_goal", has_monthly_goal_flag=F.lit(0))
    dense = dense_from_series(flagged, MONTH, month_list(settings), keep=keep, listed=["_goal"])
    return dense.select(*[c for c in dense.columns if c != "_goal"], "_goal.has_monthly_goal_flag")


def monthly_fact(daily: DataFrame, goals: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The dense monthly fact before repress and tiers: 23 columns."""
    return _with_goal_flag(series_periods(daily, MONTH, settings), goals, settings)


def active_window_monthly_fact(daily: DataFrame, goals: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """As ``monthly_fact`` but each series starts at its first active calendar month.

    The comparisons are computed over the full grid first, so every kept row has exactly the values of
    the full fact's row.
    """
    series = series_periods(daily, MONTH, settings)
    series = series.withColumn("_first_active", F.array_min(F.col(f"sums.{MONTH.period_col}")))
    dense = _with_goal_flag(series, goals, settings, keep=["_first_active"])
    return dense.where(F.col(MONTH.period_col) >= F.col("_first_active")).drop("_first_active")


def weekly_fact(daily: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every active series times every calendar week (Monday starts), with weekly comparisons."""
    return dense_from_series(series_periods(daily, WEEK, settings), WEEK, week_list(settings))
