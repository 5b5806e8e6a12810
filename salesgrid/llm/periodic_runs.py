"""Runs of words that repeat with a fixed period, such as loops of a broken generator or a stuck logger.

A run is a longest stretch in which words ``q`` apart are equal, for the smallest such ``q``, and which holds at
least ``LEAST_TURNS`` periods. Periods are proposed by string synchronising sets. At scale ``t`` (a power of two)
every window of ``t`` words has a hash, and a position belongs to the set if the smallest hash of the ``t + 1``
windows from there on is the first or the last of them. So the choice depends on the next ``2 t`` words only, and
equal stretches are cut alike. Any ``t`` neighbouring positions hold one of the set, so a run of period ``q`` has
two of them ``q`` apart with the same ``3 t`` words behind them, if ``q`` lies between ``4/3 t`` and ``8/3 t``. Two
neighbouring positions of equal context thus propose their distance as a period, which is then extended in both
directions on the words themselves.

Positions deep inside runs found at smaller scales would crowd a set and are left out of it; no longer period can
need them. The smallest periods, 1 and 2, are found by comparing neighbours.

Texts are worked on in groups, joined by marks that equal no word. Words count as equal if their 64-bit hashes are.

Defined results for odd rows: a null or empty text has no words and no runs. Each input row gives one output row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_TURNS = 4
DIRECT = 2
#: Words of the texts that are searched together; a longer text is searched alone.
GROUP_WORDS = 200_000
MIX, MIX_LATER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def joined_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of windows from those of their two parts."""
    mixed = (first ^ (first >> np.uint64(31))) * MIX + second
    return (mixed ^ (mixed >> np.uint64(29))) * MIX_LATER


def equal_steps(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, forwards or backwards, equal the word ``period`` before them."""
    total, size = 0, 32
    while True:
        if step > 0:
            now, before = words[at + total:at + total + size], words[at + total - period:at + total + size - period]
            now, before = now[:len(before)], before[:len(now)]
        else:
            end = at - total + 1
            start = max(end - size, period)
            now, before = words[start:end][::-1], words[start - period:max(end - period, 0)][::-1]
        differ = np.flatnonzero(now != before)
        if len(differ):
            return total + int(differ[0])
        total += len(now)
        if len(now) < size:
            return total
        size *= 2


def short_periods(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs (start, end, period) of the periods up to ``DIRECT``."""
    runs = []
    for period in range(1, DIRECT + 1):
        same = np.concatenate([[False], words[period:] == words[:-period], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        starts, ends = edges[::2], edges[1::2] + period
        long = ends - starts >= max(LEAST_WORDS, LEAST_TURNS * period)
        for a, b in zip(starts[long].tolist(), ends[long].tolist()):
            if period == 1 or words[a] != words[a + 1]:
                runs.append((a, b, period))
    return runs


def deep_inside(runs: list[tuple[int, int, int]], scale: int, positions: int) -> np.ndarray | None:
    """Positions whose next ``3 * scale`` words lie in a run of a period of at most a third of ``scale``."""
    known = [(a, b - 3 * scale + 1) for a, b, period in runs if 3 * period <= scale and b - a >= 3 * scale]
    if not known:
        return None
    steps = np.zeros(positions + 1, np.int64)
    starts, ends = np.array(known).T
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(ends, positions), -1)
    return np.cumsum(steps[:-1]) > 0


def proposed_periods(windows: np.ndarray, twice: np.ndarray, scale: int, runs: list) -> tuple[np.ndarray, np.ndarray]:
    """Neighbouring positions of the synchronising set with equal contexts: the first of them, and their distance.

    ``windows`` and ``twice`` hold the hashes of all windows of ``scale`` and of ``2 * scale`` words.
    """
    size = len(twice) - scale  # positions with 3 * scale words behind them
    least, width = windows, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:size], windows[scale:scale + size])
    chosen = (windows[:size] == least) | (windows[scale:scale + size] == least)
    omitted = deep_inside(runs, scale, size)
    if omitted is not None:
        chosen &= ~omitted
    at = np.flatnonzero(chosen)
    context = joined_hashes(twice[at], windows[at + 2 * scale])
    order = np.argsort(context, kind="stable")
    at, context = at[order], context[order]
    apart = np.diff(at)
    fits = (context[1:] == context[:-1]) & (3 * apart >= 4 * scale) & (3 * apart < 8 * scale)
    return at[:-1][fits], apart[fits]


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """All runs (start, end, period) of hashed words, none of them longer than ``longest``."""
    runs = short_periods(words)
    windows, scale = joined_hashes(words[:-1], words[1:]), 2
    while LEAST_TURNS * 4 * scale <= 3 * longest and len(windows) > 2 * scale:
        twice = joined_hashes(windows[:-scale], windows[scale:])
        first, apart = proposed_periods(windows, twice, scale, runs)
        order = np.lexsort((first, apart))
        period, upto = 0, 0
        for at, distance in zip(first[order].tolist(), apart[order].tolist()):
            if distance == period and at + distance < upto:
                continue  # inside the stretch that was extended last
            period = distance
            upto = at + period + equal_steps(words, at + period, period, 1)
            start = at - equal_steps(words, at + period - 1, period, -1)
            if upto - start >= max(LEAST_WORDS, LEAST_TURNS * period):
                runs.append((start, upto, period))
        windows, scale = twice, 2 * scale
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by spaces, with one period of each run left."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, end, period in runs:
            kept[start + period:end] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words).decode()


def runs_of_texts(texts: list[list[bytes]]) -> Iterator[dict]:
    """Runs and collapsed text of each text, given as its words."""
    marked = np.concatenate([np.fromiter(map(hash, [*words, ("end", i)]), np.int64, len(words) + 1) for i, words in enumerate(texts)])
    ends = np.cumsum([len(words) + 1 for words in texts])
    longest = max(map(len, texts))
    found = find_runs(marked.view(np.uint64), longest) if longest >= LEAST_WORDS else []
    owners = np.searchsorted(ends, [run[0] for run in found], "right").tolist()
    own: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (start, end, period), owner in zip(found, owners):
        before = int(ends[owner]) - len(texts[owner]) - 1
        own[owner].append((start - before, end - before, period))
    for words, runs in zip(texts, own):
        yield {"runs": [{"start": a, "length": b - a, "period": q} for a, b, q in runs], "collapsed": collapse(words, runs)}


def periodic_runs(text: Column) -> Column:
    """Struct column with the ``runs`` of each text and the text without their repetitions."""
    kind = pa.struct([
        ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))), ("collapsed", pa.string())])

    @F.arrow_udf(FOUND)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows, group, size = [], [], 0
            for text in texts:
                group.append(text.as_buffer().to_pybytes().split() if text.is_valid else [])
                size += len(group[-1])
                if size >= GROUP_WORDS:
                    rows.extend(runs_of_texts(group))
                    group, size = [], 0
            if group:
                rows.extend(runs_of_texts(group))
            yield pa.array(rows, kind)

    return found(text)


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """``doc_id``, the number of runs, the longest run, and digests of all runs and of the collapsed text."""
    found = documents.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    # the greatest length first, then the smallest start and period
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    top = found.withColumn("top", longest)
    return top.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("top.start")).alias("start"), F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"), F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
