"""Current state of an extract log: the latest row of each id.

Quote snapshots and order-line versions arrive as an append-only log; a later row replaces the
earlier one whole. ``groupBy(id).agg(max_by(...))`` keeps that a two-phase aggregation, so even an
id with a huge number of rows collapses to one row per task before the shuffle, unlike a
``row_number`` window, which would send every row of a hot id to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_COL = "extracted_at"


def latest_versions(log: DataFrame, id_cols: str | list[str], order_col: str = ORDER_COL) -> DataFrame:
    """One row per id: all columns of its row with the greatest ``order_col``.

    Rows equal in id and ``order_col`` are copies of one another, so which one wins a tie does not
    matter. The result does not depend on input order or partitioning, and feeding the same rows
    twice gives the same table.
    """
    ids = [id_cols] if isinstance(id_cols, str) else list(id_cols)
    others = [c for c in log.columns if c not in ids]
    latest = F.max_by(F.struct(*[F.col(c) for c in others if c != order_col]), F.col(order_col)).alias("_latest")
    versions = log.groupBy(*ids).agg(latest, F.max(order_col).alias(order_col))
    return versions.select(*ids, *[F.col(c if c == order_col else f"_latest.{c}").alias(c) for c in others])


def current_quotes(quotes: DataFrame) -> DataFrame:
    return latest_versions(quotes, "quote_id")


def current_lines(lines: DataFrame) -> DataFrame:
    return latest_versions(lines, "order_line_id")


def merge_versions(current: DataFrame, batch: DataFrame, id_cols: str | list[str]) -> DataFrame:
    """Upsert a batch of log rows into a current-state table: the latest row per id wins.

    Because ``latest_versions`` is order-free and idempotent, merging batches in any order, in any
    split, or one batch twice gives the same table.
    """
    return latest_versions(current.unionByName(batch), id_cols)


def newer_rows(batch: DataFrame, current: DataFrame | None, id_col: str) -> DataFrame:
    """Rows of ``batch`` that would change ``current``: unknown ids, and versions extracted later than the stored ones."""
    if current is None:
        return batch
    stored = current.select(id_col, F.col("extracted_at").alias("_stored_at"))
    joined = batch.join(stored, id_col, "left")
    return joined.where("_stored_at IS NULL OR extracted_at > _stored_at").select(*batch.columns)
