"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesgrid.session import new_work_dir


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` written once as Parquet and read back.

    Later steps then read files instead of repeating the work behind them, and a lost executor costs
    only its running tasks.
    """
    path = new_work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
