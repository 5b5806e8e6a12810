"""How far the word use of each source differs from that of the other sources of its language.

Terms are runs of letters and non-ASCII characters, with A to Z lowered. A language keeps the terms that occur
in enough of its documents. Every source then has a smoothed share of each kept term in whole billionths, and two
shares ``p`` and ``q`` differ by ``f = (p - q)^2 / (p + q)``, rounded down. All arithmetic is on whole numbers.

Most terms are rare, so most columns of counts hold few distinct values. The kept terms of a language are dealt
into blocks; a block reorders its terms so that equal counts stand together, run-length encodes the column of
each source, and compares two sources once for each stretch between run boundaries instead of for each term.

Defined results for odd rows: null texts, languages and sources count as empty ones, repeated rows count as often
as they occur, and a source without kept terms still gets its rows. An empty table gives none.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesgrid.llm.storage import stored

#: Lowers A to Z and turns every other ASCII character that is no letter into a space.
LETTERS = bytes(ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(128)) + bytes(range(128, 256))
#: Counted terms that a task holds before it passes them on.
HELD_TERMS = 400_000
#: Sources times terms of one block of the comparison.
BLOCK_CELLS = 4_000_000
WHOLE = 1_000_000_000
COUNTED = pa.schema([(c, pa.string()) for c in ("lang", "source", "term")] + [("n", pa.int64()), ("documents", pa.int64())])


def count_terms(documents: DataFrame) -> DataFrame:
    """``lang, source, term, n, documents``: occurrences of each term and documents that hold it, in partial sums."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = defaultdict(lambda: (Counter(), Counter()))
        held = 0

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, holders) in found.items():
                terms = pa.array(n, pa.binary()).cast(pa.string())
                names = [pa.repeat(pa.scalar(v, pa.string()), len(n)) for v in (lang, source)]
                counts = [pa.array(list(c), pa.int64()) for c in (n.values(), map(holders.__getitem__, n))]
                yield pa.RecordBatch.from_arrays([*names, terms, *counts], schema=COUNTED)
            found.clear()

        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                terms = text.encode().translate(LETTERS).split()
                n, holders = found[lang, source]
                before = len(n)
                n.update(terms)
                holders.update(set(terms))
                held += len(n) - before
                if held > HELD_TERMS:
                    yield from rows()
                    held = 0
        yield from rows()

    return documents.select("lang", "source", "text").mapInArrow(counted, "lang string, source string, term string, n bigint, documents bigint")


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share in billionths, from 1 up; decimals hold the product for counts of any size."""
    scaled, whole = (n + 2).cast("decimal(20,0)") * F.lit(WHOLE), (total + 2 * terms).cast("decimal(20,0)")
    return 1 + F.call_function("div", scaled, whole)


def runs_of(column: np.ndarray) -> np.ndarray:
    """Where the runs of equal values begin."""
    return np.flatnonzero(np.append(True, column[1:] != column[:-1]))


def divergences(shares: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``f`` summed over all terms, for every two rows of ``shares`` (one row for each source)."""
    sources, terms = shares.shape
    if not terms:
        yield from ((a, b, 0) for a in range(sources) for b in range(a))
        return
    shares = shares[:, np.lexsort(shares)]
    starts = [runs_of(row) for row in shares]
    for a in range(sources):
        for b in range(a):
            cuts = np.union1d(starts[a], starts[b])
            p, q = shares[a, cuts], shares[b, cuts]
            yield a, b, int(((p - q) ** 2 // (p + q) * np.diff(cuts, append=terms)).sum())


def compare_block(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Divergence of every two sources over one block of terms."""
    names = sources["source"].to_pylist()
    place = {name: i for i, name in enumerate(names)}
    shares = np.repeat(sources["absent"].fill_null(0).to_numpy()[:, None], terms.num_rows, axis=1)
    for i, found in enumerate(terms["found"].to_pylist()):
        for one in found:
            shares[place[one["source"]], i] = one["share"]
    pairs = [(names[a], names[b], f) for a, b, f in divergences(shares)]
    lang = sources["lang"][0].as_py()
    return pa.table({
        "lang": pa.array([lang] * len(pairs), pa.string()), "a": pa.array([p[0] for p in pairs], pa.string()),
        "b": pa.array([p[1] for p in pairs], pa.string()), "value": pa.array([p[2] for p in pairs], pa.int64()),
    })


def source_divergence(documents: DataFrame, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank``.

    Part ``pair`` lists every other source of the language by divergence; part ``term`` the ``top_terms`` terms
    that the source uses more than its language does and that add most to the divergence from it.
    """
    texts = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = stored(
        count_terms(texts).repartition("lang", "term").groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
        .groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("found"))
        .filter(F.col("documents") >= least_documents), "terms")

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    totals = kept.select("lang", F.inline("found")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (
        texts.groupBy("lang", "source").agg(F.count("*").alias("_rows")).drop("_rows")
        .join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
    )
    numbered = groups.withColumn("sources", F.count("*").over(Window.partitionBy("lang")))
    blocks = F.greatest(F.ceil(F.col("terms") * F.col("sources") / BLOCK_CELLS), F.lit(1)).cast("int")
    groups = stored(numbered.withColumn("blocks", blocks), "sources")

    # The result has a row for every two sources of a language, so the list of sources is small beside it.
    shares = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("found")).join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "blocks", share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_share"))
    return _pairs(shares, groups).unionByName(_terms(shares, top_terms))


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    block = F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block")
    terms = shares.groupBy("lang", "term", "blocks").agg(F.collect_list(F.struct("source", "share")).alias("found")).select("lang", block, "found")
    absent = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).alias("absent")
    sources = groups.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", absent)
    compared = terms.groupBy("lang", "block").cogroup(sources.groupBy("lang", "block")).applyInArrow(
        compare_block, "lang string, a string, b string, value bigint")
    summed = compared.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))
    return _ranked(summed.select("lang", "value", F.inline(both)), "pair")


def _terms(shares: DataFrame, most: int) -> DataFrame:
    p, q = F.col("share"), F.col("lang_share")
    value = F.call_function("div", (p - q) * (p - q), p + q)
    found = shares.filter(p > q).select("lang", "source", F.col("term").alias("item"), value.alias("value"))
    return _ranked(found, "term").filter(F.col("rank") <= most)


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank)
