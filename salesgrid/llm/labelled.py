"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesgrid.llm.storage import stored


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int, folds: int, held_out: int) -> DataFrame:
    """At most ``most`` documents as ``doc_id, text, label`` (0 or 1), written to the shared folder.

    Rows of the held-out fold (CRC-32 of the id's text modulo ``folds``), null labels and null texts take
    no part. The sample is chosen by a hash of the id, so it is the same on every run, and only its ids
    are broadcast.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % folds
    known = labels.filter(F.col(label).isNotNull() & (fold != held_out))
    chosen = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = documents.filter("text is not null").select("doc_id", "text")
    return stored(texts.join(F.broadcast(chosen), "doc_id"), "sample")


def is_held_out(folds: int, held_out: int):
    """Column that tells whether ``doc_id`` belongs to the held-out fold."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == held_out
