"""Typed loading of the raw input CSV files.

Each file has a header row and is read with its table's declared schema by column position; a field
that does not parse as its type fails the whole load (``FAILFAST``), so nothing is coerced or
dropped silently. Text keeps its leading and trailing spaces, and an empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.plans.store import StoredTables
from salesgrid.schemas import RAW_SCHEMAS, RAW_TABLES

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "encoding": "UTF-8",
}


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMAS[table]).options(**CSV_OPTIONS).option("mode", "FAILFAST").option(
        "enforceSchema", "true"
    ).csv(path)


def load_csv_tables(spark: SparkSession, csv_folder: str, target_root: str, tables: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    """Load ``<csv_folder>/<table>.csv`` for each table into typed Parquet tables published together;
    return the row count loaded per table."""
    store = StoredTables(spark, target_root)
    counts = []
    for table in tables:
        loaded = store.write(table, read_csv_table(spark, f"{csv_folder.rstrip('/')}/{table}.csv", table))
        counts.append(loaded.agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).cast("long").alias("row_count")))
    store.publish()
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a table as CSV in the layout ``read_csv_table`` expects."""
    df.write.options(**CSV_OPTIONS).mode("errorifexists").csv(path)
