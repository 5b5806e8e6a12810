"""Exact top-k search by inner product, pruned with segment statistics at several resolutions.

A vector cut into segments of equal width keeps a mean and a deviation for each. For two vectors, the sum
over segments of width * (difference of means squared + difference of deviations squared) never exceeds
their squared distance, and finer segments bound it more tightly. Together with the squared lengths this
bounds the inner product from above, so candidates that cannot reach a query's current top k are dropped,
coarse to fine, and exact scores are computed only for the survivors.

Queries and rows are dealt into blocks of a bounded size, and each task compares one block of either side.
It returns ``k`` rows for each query, which a second pass merges.

Defined results for odd rows: vectors that are null or empty, or hold null or non-finite components, take
no part, nor do rows without an id, and only vectors of equal length are compared. Ties go to the smaller id.
A repeated row is a candidate as often as it occurs; rows with the query's own id are no candidates for it. Of
different vectors under the id of a query, the smallest in order of components is searched for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

QUERY_BLOCK = 4_096
ROW_BLOCK = 32_768
CANDIDATES = 1_024
FIRST_CANDIDATES = 64
SEGMENTS = (2, 8)
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of the segments of each row, scaled so that plain distances between the results
    are lower bounds of the distances between rows. Widths may differ by one."""
    width = vectors.shape[1]
    cuts = np.linspace(0, width, min(segments, width) + 1).astype(int)
    wide = np.diff(cuts)
    means = np.add.reduceat(vectors, cuts[:-1], axis=1) / wide
    squares = np.add.reduceat(vectors * vectors, cuts[:-1], axis=1) / wide
    return np.concatenate([means, np.sqrt(np.maximum(squares - means * means, 0))], axis=1) * np.sqrt(np.tile(wide, 2))


class QueryBlock:
    """Some queries with their best candidates so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.lengths = (vectors * vectors).sum(1)
        self.statistics = [segment_statistics(vectors, s) for s in SEGMENTS]
        self.best_ids = np.full((len(ids), k), np.iinfo(np.int64).max)
        self.best = np.full((len(ids), k), -np.inf)

    def visit(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in one block of candidates."""
        lengths = (vectors * vectors).sum(1)
        open_pairs = self.ids[:, None] != ids[None, :]
        for own, segments in zip(self.statistics, SEGMENTS):
            theirs = segment_statistics(vectors, segments)
            # |q - x|^2 >= |s(q) - s(x)|^2, hence q.x <= (|q|^2 + |x|^2 - |s(q)|^2 - |s(x)|^2) / 2 + s(q).s(x)
            rest_q, rest_x = (self.lengths - (own * own).sum(1)) / 2, (lengths - (theirs * theirs).sum(1)) / 2
            bound = own @ theirs.T
            bound += rest_q[:, None]
            bound += rest_x
            slack = 1e-9 * (np.sqrt(self.lengths.max(initial=0) * lengths.max(initial=0)) + 1)
            open_pairs &= bound >= self.best[:, -1:] - slack
        query, candidate = np.nonzero(open_pairs)
        if not len(query):
            return
        scores = np.empty(len(query))
        for i in range(0, len(query), 65536):
            part = slice(i, i + 65536)
            scores[part] = np.einsum("ij,ij->i", self.vectors[query[part]], vectors[candidate[part]])
        touched = np.unique(query)
        query = np.concatenate([query, np.repeat(touched, self.k)])
        found_ids = np.concatenate([ids[candidate], self.best_ids[touched].ravel()])
        scores = np.concatenate([scores, self.best[touched].ravel()])
        order = np.lexsort((found_ids, -scores, query))
        query, found_ids, scores = query[order], found_ids[order], scores[order]
        starts = np.searchsorted(query, touched)
        top = starts[:, None] + np.arange(self.k)
        self.best_ids[touched], self.best[touched] = found_ids[top], scores[top]

    def rows(self) -> pa.RecordBatch:
        real = np.isfinite(self.best)
        columns = [np.repeat(self.ids, self.k)[real.ravel()], self.best_ids[real], self.best[real].astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def usable(embeddings: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and whole-number components ``floor(scale * x)`` of the vectors that take part."""
    wide = F.transform("embedding", lambda x: x.cast("double"))
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return embeddings.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & fine & (F.size("embedding") > 0)).select(
        "vec_id", F.transform(wide, lambda x: F.floor(x * scale).cast("double")).alias("v"))


def nearest_by_inner_product(embeddings: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best candidates of every row that ``is_query`` selects."""
    vectors = usable(embeddings, scale).withColumn("width", F.size("v"))
    queries = vectors.filter(is_query).groupBy("vec_id").agg(F.min("v").alias("v")).withColumn("width", F.size("v"))
    n_queries, n_rows = embeddings.agg(F.count_if(is_query), F.count("*")).first()
    query_blocks, row_blocks = -(-n_queries // QUERY_BLOCK) or 1, -(-n_rows // ROW_BLOCK) or 1

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        """Rows in their block, once for every block of the other side."""
        own_block = F.pmod(F.xxhash64("vec_id", "v"), F.lit(blocks)).cast("int").alias(own)
        return rows.select("width", own_block, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other), "vec_id", "v")

    def best_of_blocks(wanted: pa.Table, rows: pa.Table) -> pa.Table:
        if not wanted.num_rows or not rows.num_rows:
            return pa.Table.from_batches([], FOUND)
        block = QueryBlock(*_arrays(wanted), k)
        ids, values = _arrays(rows)
        for i in (0, *range(FIRST_CANDIDATES, len(ids), CANDIDATES)):  # the first few, all scored, set the bar
            most = CANDIDATES if i else FIRST_CANDIDATES
            block.visit(ids[i:i + most], values[i:i + most])
        return pa.Table.from_batches([block.rows()])

    key = ["width", "query_block", "row_block"]
    left = dealt(queries, "query_block", query_blocks, "row_block", row_blocks).groupBy(*key)
    right = dealt(vectors, "row_block", row_blocks, "query_block", query_blocks).groupBy(*key)
    found = left.cogroup(right).applyInArrow(best_of_blocks, "query_id bigint, vec_id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def _arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = np.concatenate([c.flatten().to_numpy() for c in table["v"].chunks])
    return table["vec_id"].to_numpy(), values.reshape(table.num_rows, -1)
