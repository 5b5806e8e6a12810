"""The chain of facts one refresh builds, assembled once per input folder and settings.

Each property is a lazy DataFrame; building the chain runs no Spark job. Queries share the
intermediate frames, so Catalyst sees identical subplans and reuses their exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.config import DEFAULT, KEYS, Settings
from salesgrid.operators import activity, calendar, tiers, timeseries, versions
from salesgrid.sources.tables import Inputs


class SalesModel:
    def __init__(self, spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULT):
        self.spark = spark
        self.inputs = inputs
        self.settings = settings

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> "SalesModel":
        return cls(spark, Inputs.from_folder(spark, folder), settings)

    @cached_property
    def calendar(self) -> DataFrame:
        return calendar.build_calendar(self.spark, self.settings)

    @cached_property
    def quotes_now(self) -> DataFrame:
        return versions.current_quotes(self.inputs.quotes)

    @cached_property
    def lines_now(self) -> DataFrame:
        return versions.current_lines(self.inputs.lines)

    def lines_with(self, *columns: str) -> DataFrame:
        """Current lines with only ``columns``: the log is pruned before the latest version is
        chosen, so the scan reads just those columns plus the id and extract time."""
        return versions.latest_versions(self.inputs.lines.select("order_line_id", *columns, "extracted_at"), "order_line_id")

    def quotes_with(self, *columns: str) -> DataFrame:
        """Current quotes with only ``columns`` (see ``lines_with``)."""
        return versions.latest_versions(self.inputs.quotes.select("quote_id", *columns, "extracted_at"), "quote_id")

    @cached_property
    def daily(self) -> DataFrame:
        # Line cost is never used by the facts, so it is not read.
        booked = self.lines_with(*KEYS, "booked_date", "revenue_amt", "direct_margin_amt")
        return activity.daily_fact_from_current(self.quotes_now, booked)

    @cached_property
    def dense(self) -> DataFrame:
        return timeseries.dense_monthly(self.daily, self.settings)

    @cached_property
    def measures_fact(self) -> DataFrame:
        """The tiered fact's rows with its measure columns only.

        The tiered fact is the dense fact with per-rep labels attached one-to-one, so queries that
        only sum measures read the dense fact and skip the (rep, month) join entirely.
        """
        return self.dense

    def totals(self, *by: str, quote_money: bool = False, grain: timeseries.Grain = timeseries.MONTH) -> DataFrame:
        """The dense fact summed to the ``by`` columns and period, without building the dense fact.

        Quote amounts are read, and returned, only with ``quote_money``.
        """
        quotes = self.quotes_now
        if not quote_money:
            absent = F.lit(None).cast("decimal(12,2)")
            quotes = self.quotes_with(*KEYS, "issued_date", "accepted_date").select("*", absent.alias("quote_amount"), absent.alias("quote_direct_margin"))
        lines = self.lines_with(*KEYS, "booked_date", "revenue_amt", "direct_margin_amt")
        found = timeseries.dense_totals(activity.events(quotes, lines), list(by), grain, self.settings)
        return found if quote_money else found.drop(*[c for c in found.columns if c.startswith(("issued_quote_dollars", "issued_quote_direct_margin"))])

    @cached_property
    def latest(self) -> DataFrame:
        """The calendar's last month of the dense fact, built alone and without quote amounts."""
        absent = F.lit(None).cast("decimal(12,2)")
        quotes = self.quotes_with(*KEYS, "issued_date", "accepted_date").select("*", absent.alias("quote_amount"), absent.alias("quote_direct_margin"))
        lines = self.lines_with(*KEYS, "booked_date", "revenue_amt").withColumn("direct_margin_amt", absent)
        return timeseries.one_month(activity.events(quotes, lines), calendar.month_list(self.settings)[-1], self.settings)

    @cached_property
    def latest_status(self) -> DataFrame:
        return tiers.rep_month_status(self.latest, self.inputs.goals, self.inputs.reps)

    @cached_property
    def latest_labels(self) -> DataFrame:
        return tiers.rep_month_labels(self.latest_status, self.settings)

    @cached_property
    def monthly(self) -> DataFrame:
        return timeseries.monthly_fact(self.daily, self.inputs.goals, self.settings)

    @cached_property
    def status(self) -> DataFrame:
        rated = timeseries.dense_monthly(self.daily, self.settings, tiers.RATED_MEASURES)
        return tiers.rep_month_status(rated, self.inputs.goals, self.inputs.reps)

    @cached_property
    def labels(self) -> DataFrame:
        return tiers.rep_month_labels(self.status, self.settings)

    @cached_property
    def tiered(self) -> DataFrame:
        series = timeseries.series_periods(self.daily, timeseries.MONTH, self.settings)
        return tiers.tiered_fact_of_series(series, self.inputs.goals, self.inputs.reps, self.settings)

    @cached_property
    def weekly(self) -> DataFrame:
        return timeseries.weekly_fact(self.daily, self.settings)
