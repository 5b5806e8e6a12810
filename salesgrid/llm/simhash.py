"""Near-duplicate documents by SimHash fingerprints and an inverted index over their bytes.

Two fingerprints that differ in at most ``max_bits`` bits differ in at most that many of their eight
bytes, so they share at least ``8 - max_bits`` bytes at the same positions. The index lists fingerprints
under combinations of (position, byte) chosen so that every pair with that many shared bytes meets under
at least one entry. For every pair that meets, the shared bytes are counted, pairs below the guaranteed
minimum are dropped, and the rest are verified bit by bit.

Only distinct fingerprints are indexed, so exact copies cost nothing here. An entry gives a spanning
forest of its links instead of all its pairs: that keeps every connection and grows with the entry's
size, not its square. Entries above ``ENTRY_ROWS`` are cut into blocks, and each pair of blocks is
compared in a task of its own.

Defined results for odd rows: a null or empty text has no words and the fingerprint 0, which is linked
like any other; a text shorter than a shingle is one shingle; equal texts share a component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from salesgrid.llm.components import connected_components
from salesgrid.llm.storage import stored

HASH_SEED = 42
ENTRY_ROWS = 20_000
SMALL_RUN = 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of a UTF-8 text: bit i is set if it is set in over half of the shingles' hashes."""
    words = text.lower().split()  # on bytes both treat ASCII only
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if count > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8", count).view(np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(hashes[i:i + 65536], axis=1).sum(0, dtype=np.int64) for i in range(0, count, 65536))
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """Fingerprint of each text as a signed 64-bit number."""

    @F.arrow_udf("bigint")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words) for t in texts], pa.int64())

    return hashed(text)


def index_positions(min_shared: int, size: int = 3) -> list[tuple[int, ...]]:
    """Sets of ``size`` byte positions such that any ``min_shared`` of the eight positions contain one."""
    size = min(size, min_shared)
    open_sets = set(combinations(range(8), min_shared))
    chosen = []
    while open_sets:
        best = max(combinations(range(8), size), key=lambda c: sum(set(c) <= set(s) for s in open_sets))
        open_sets = {s for s in open_sets if not set(best) <= set(s)}
        chosen.append(best)
    return chosen


def near(differing: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether each XOR of two fingerprints passes the count of shared bytes and then the count of bits."""
    shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(1)
    passed = shared >= 8 - max_bits
    passed[passed] = np.bitwise_count(differing.view(np.uint64)[passed]) <= max_bits
    return passed


def spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the same fingerprints as all near pairs among ``values`` do, without cycles."""
    links = []
    while len(values) > 1:
        found, values = [values[0]], values[1:]
        while found and len(values):
            one = found.pop()
            close = near(values ^ one, max_bits)
            links += [(int(one), int(v)) for v in values[close]]
            found += list(values[close])
            values = values[~close]
    return links


def links_of_entries(entries: np.ndarray, values: np.ndarray, max_bits: int) -> np.ndarray:
    """Links within each run of equal ``entries``."""
    edges = np.flatnonzero(np.r_[True, entries[1:] != entries[:-1], True])
    sizes = np.diff(edges)
    found = [np.empty((0, 2), np.int64)]
    small = np.repeat(sizes <= SMALL_RUN, sizes)
    left = np.flatnonzero(small)
    for apart in range(1, SMALL_RUN):
        left = left[left + apart < len(entries)]
        left = left[entries[left] == entries[left + apart]]
        close = near(values[left] ^ values[left + apart], max_bits)
        found.append(np.stack([values[left[close]], values[left[close] + apart]], 1))
    for k in np.flatnonzero(sizes > SMALL_RUN):
        found.append(np.array(spanning_links(values[edges[k]:edges[k + 1]], max_bits), np.int64).reshape(-1, 2))
    return np.concatenate(found)


def near_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``node``, ``other``) that connect all distinct ``fingerprint`` values within ``max_bits`` of each other."""
    if not 0 < max_bits < 8:
        raise ValueError("max_bits must be from 1 to 7: the index needs at least one shared byte")
    byte = [F.shiftrightunsigned("fingerprint", 56 - 8 * p).bitwiseAND(F.lit(255)) for p in range(8)]
    keys = []
    for number, positions in enumerate(index_positions(8 - max_bits)):
        key = F.lit(number).cast("bigint")
        for p in positions:
            key = key * 256 + byte[p]
        keys.append(key)
    listed = fingerprints.select("fingerprint", F.explode(F.array(*keys)).alias("entry"))

    large = listed.groupBy("entry").count().filter(F.col("count") > ENTRY_ROWS)
    large = stored(large.select("entry", F.ceil(F.col("count") / ENTRY_ROWS).cast("int").alias("blocks")), "entries")
    if large.isEmpty():
        dealt = listed.select("entry", "fingerprint")
    else:
        block = F.expr("pmod(xxhash64(fingerprint), blocks)")
        dealt = (
            listed.join(large, "entry", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("block", block)
            .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(F.xxhash64("entry", F.least("block", "with"), F.greatest("block", "with")).alias("entry"), "fingerprint")
        )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = values = np.empty(0, np.int64)

        def linked(upto: int) -> pa.RecordBatch:
            found = links_of_entries(entries[:upto], values[:upto], max_bits)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["node", "other"])

        for batch in batches:
            entries = np.concatenate([entries, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy()])
            whole = int(np.searchsorted(entries, entries[-1])) if len(entries) else 0  # the last entry may go on
            if whole:
                yield linked(whole)
                entries, values = entries[whole:], values[whole:]
        if len(entries):
            yield linked(len(entries))

    return dealt.repartition("entry").sortWithinPartitions("entry").mapInArrow(link, "node bigint, other bigint")


def groups_of_fingerprints(hashed: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint``, the ``component`` that links join it to, and ``component_id``, the smallest ``doc_id`` in it."""
    distinct = stored(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    components = connected_components(near_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    joined = distinct.join(components, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return joined.join(smallest, "component").select("fingerprint", "component", "component_id")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id`` that links reach."""
    hashed = stored(documents.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    return hashed.join(groups_of_fingerprints(hashed, max_bits), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of each group, with all its columns: that of the smallest ``doc_id``.

    Rows without a ``doc_id`` come last, and any one of equals stays. Different texts under one ``doc_id`` all stay.
    """
    numbered = documents.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place"),
                                simhash(documents["text"], shingle_words).alias("fingerprint"))
    rows = stored(numbered, "numbered")
    hashed = rows.select(F.col("row.doc_id"), "place", "fingerprint")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "place")
    first = hashed.join(groups_of_fingerprints(hashed, max_bits), "fingerprint").groupBy("component").agg(F.min_by("place", order).alias("place"))
    return rows.join(first, "place", "left_semi").select("row.*")
