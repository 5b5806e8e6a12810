"""Reading the raw input tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.schemas import RAW_SCHEMAS

#: The two extract logs, which are nearly all of the input.
LOGS = ("fact_quote_events", "fact_booked_sales_lines")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table stored as ``<folder>/<name>.parquet``, with columns cast to the declared types.

    The casts are no-ops when the file already has the declared types, so they cost nothing in the
    plan and keep filters and column pruning pushed into the scan.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    schema = RAW_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def file_state(spark: SparkSession, folder: str, tables: tuple[str, ...]) -> str:
    """A number that changes whenever a file of one of the tables is written, added or removed.

    It comes from the listing alone; no file is opened.
    """
    paths = [f"{folder.rstrip('/')}/{name}.parquet" for name in tables]
    files = spark.read.format("binaryFile").load(paths).select("path", "modificationTime", "length")
    row = files.agg(F.count("*"), F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))).first()
    return f"{row[0]}:{row[1]}"


def stored_bytes(spark: SparkSession, folder: str, tables: tuple[str, ...]) -> int:
    """Size of the files of some tables, from the listing alone."""
    paths = [f"{folder.rstrip('/')}/{name}.parquet" for name in tables]
    return spark.read.format("binaryFile").load(paths).agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]


@dataclass(frozen=True)
class Inputs:
    """The raw tables one refresh reads. Frames are lazy; nothing is scanned until an action."""

    branches: DataFrame
    reps: DataFrame
    customers: DataFrame
    project_types: DataFrame
    quotes: DataFrame
    lines: DataFrame
    goals: DataFrame
    folder: str = ""

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Inputs":
        return cls(
            branches=read_table(spark, folder, "dim_branch"),
            reps=read_table(spark, folder, "dim_sales_rep"),
            customers=read_table(spark, folder, "dim_customer_account"),
            project_types=read_table(spark, folder, "dim_project_type"),
            quotes=read_table(spark, folder, "fact_quote_events"),
            lines=read_table(spark, folder, "fact_booked_sales_lines"),
            goals=read_table(spark, folder, "fact_rep_goals"),
            folder=folder,
        )
