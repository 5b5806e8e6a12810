"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesgrid.llm.storage import stored


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (``node``, ``other``, both bigint) the smallest node it can reach.

    Every round hangs the larger neighbours of a node below its smallest neighbour, then does the same
    with the smaller ones, until all trees are stars. Rounds grow with the logarithm of the longest
    path. A node with very many links is pre-aggregated before it is shuffled, and its rows can be split
    by a skewed join. Links from a node to itself and repeated links change nothing.
    """
    pair = [F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")]
    links = stored(links.filter("node <> other").select(*pair).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        low = _lowest_neighbour(both).select("node", F.least("node", "low").alias("low"))
        hung = both.join(low, "node").filter("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        hung = hung.distinct()
        low = _lowest_neighbour(hung)
        lower = hung.join(low, "node").filter("other <> low").select(F.col("other").alias("node"), F.col("low").alias("other"))
        links = stored(lower.union(low.withColumnRenamed("low", "other")).distinct(), "links")
        # equal counts and equal sums of 64-bit hashes: the links are the same set as before
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return links.select("node", F.col("other").alias("component")).union(roots)
