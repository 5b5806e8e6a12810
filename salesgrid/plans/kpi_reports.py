"""Nightly publication of the KPI reports behind the dashboards.

The reports read the stored monthly fact. It is rebuilt only if an input file, or the calendar, has changed since it
was written, so a report never rests on an outdated fact and a second run is cheap. The six report tables are
published together: readers see those of one run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.config import DEFAULT, Settings
from salesgrid.operators import kpis
from salesgrid.plans.incremental import month_part
from salesgrid.plans.refresh import MONTHLY_TABLE, write_facts
from salesgrid.plans.store import StoredTables
from salesgrid.schemas import TOTAL_MONEY
from salesgrid.sources.tables import Inputs, file_state

FACT_INPUTS = ("fact_quote_events", "fact_booked_sales_lines", "fact_rep_goals", "dim_sales_rep")
#: Column of each report whose sum is reported as its control total.
CONTROL_COLUMNS = {
    "kpi_booked_vs_prior": "booked_sales_dollars",
    "kpi_closed_rate": "issued_quote_count",
    "kpi_direct_margin": "booked_sales_direct_margin",
    "kpi_quotes_per_working_day": "issued_quotes_last3months",
    "kpi_tier_distribution": "rep_count",
    "kpi_building_type_mix": "issued_quote_dollars",
}


def kpi_reports(tables: StoredTables, inputs: Inputs, settings: Settings = DEFAULT) -> dict[str, DataFrame]:
    """The six reports, from the stored monthly fact; two of them read its latest month alone."""
    fact = tables.read(MONTHLY_TABLE)
    latest = tables.read(MONTHLY_TABLE, [f"{kpis.latest_month(settings):%Y-%m}"])
    return {
        "kpi_booked_vs_prior": kpis.booked_vs_prior(fact),
        "kpi_closed_rate": kpis.closed_rate(fact, inputs.reps, settings),
        "kpi_direct_margin": kpis.direct_margin(fact),
        "kpi_quotes_per_working_day": kpis.quotes_per_working_day(latest, latest, inputs.reps, inputs.branches, settings),
        "kpi_tier_distribution": kpis.tier_distribution(latest, inputs.reps, settings),
        "kpi_building_type_mix": kpis.building_type_mix(fact, inputs.project_types),
    }


def publish_kpi_reports(spark: SparkSession, inputs: Inputs, target_root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Bring the stored facts up to date, write the six reports, publish all; one summary row per report."""
    tables = StoredTables(spark, target_root)
    basis = f"{file_state(spark, inputs.folder, FACT_INPUTS)} {settings}"
    if tables.note.get("facts_basis") != basis:
        write_facts(tables, inputs, settings)
    summaries = []
    for name, report in kpi_reports(tables, inputs, settings).items():
        written = tables.write(name, report)
        total = F.coalesce(F.sum(CONTROL_COLUMNS[name]), F.lit(0)).cast(TOTAL_MONEY)
        summaries.append(written.agg(F.lit(name).alias("report_name"), F.count("*").alias("row_count"), total.alias("control_total")))
    tables.publish(facts_basis=basis)
    return reduce(DataFrame.unionByName, summaries)
