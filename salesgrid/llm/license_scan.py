"""License notices found in texts by MinHash over overlapping windows of words.

Notices are grouped by length. For each group, a text is covered by overlapping windows so that a whole
notice always lies inside one of them. Windows and notices with an equal minimum in any band are compared
exactly: the share of the notice's word shingles found in the window must reach ``MIN_CONTAINMENT``. The
number of bands follows from the least similarity that a window holding such a notice can have, so that it
is missed with a probability of at most ``MISS``.

Words are compared in lower case without punctuation. Shingles have ``SHINGLE_WORDS`` words; a shorter
notice is one shingle. Defined results for odd rows: null and empty texts hold no notices, and a notice
that occurs several times is reported at each place.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesgrid.llm.notices import LICENSE_NOTICES
from salesgrid.llm.toxicity import LETTERS

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
MISS = 0.001
ROLL = np.uint64(0x9E3779B97F4A7C15)


def bands_for(similarity: float, rows: int = 1, miss: float = MISS) -> int:
    """Bands of ``rows`` minima each that miss a pair of this similarity with at most the given probability."""
    return math.ceil(math.log(miss) / math.log(1 - similarity**rows))


def shingles(words: list[bytes], size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` words."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    rolled = hashes[:len(words) - size + 1].copy()
    for i in range(1, size):
        rolled = rolled * ROLL + hashes[i:len(words) - size + 1 + i]
    return rolled ^ (rolled >> np.uint64(31))


def separate_copies(at: list[int], which: list[int], notice: list[int], least: int, reach: int) -> Iterator[tuple[int, int]]:
    """First place and number of distinct shingles of each copy of a notice.

    ``at`` has the places in a text of the shingles that it shares with ``notice``, and ``which`` the shingles
    there. A copy has ``least`` distinct shingles or more within ``reach`` places.
    """
    often, place = Counter(notice), {s: i for i, s in reversed(list(enumerate(notice)))}
    held, first, end = Counter(), 0, 0

    def starts_over(i: int) -> bool:
        """Whether another copy begins here, and not a part of this one that was moved."""
        return place[which[i]] < place[which[i - 1]] and len(set(which[i:bisect_left(at, at[i] + reach)])) >= least

    while end < len(at):
        held[which[end]] += 1
        end += 1
        while at[end - 1] - at[first] >= reach or held[which[first]] > often[which[first]]:
            held[which[first]] -= 1
            first += 1
        held = +held if 0 in held.values() else held
        if len(held) < least:
            continue
        while end < len(at) and at[end] - at[first] < reach:
            if held[which[end]] < often[which[end]]:
                if starts_over(end):
                    break
                held[which[end]] += 1
            elif which[end] == which[first] and at[end] - at[first + 1] < at[end - 1] - at[first]:
                first += 1  # a stray shingle before the copy
            else:
                break
            end += 1
        yield at[first], len(held)
        held, first = Counter(), end


class NoticeGroup:
    """Notices with the same shingle size and about as many shingles: from just over half of ``step`` to ``step``."""

    def __init__(self, size: int, step: int, notices: dict[str, np.ndarray]) -> None:
        self.size, self.step, self.names = size, step, list(notices)
        self.whole = [s.tolist() for s in notices.values()]
        self.shingles = [np.unique(s) for s in notices.values()]
        fewest = min(map(len, self.shingles))
        kept = math.ceil(MIN_CONTAINMENT * fewest)
        bands = bands_for(kept / (2 * step + fewest - kept)) if step > 1 else 1
        self.mix = np.random.default_rng(size * 1000 + step).integers(1, 2**63, bands, np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
        self.minima = np.stack([(s * self.mix).min(1) for s in self.shingles], 1)

    def find(self, found: np.ndarray) -> Iterator[tuple[int, str, float]]:
        """First shingle, name and containment of each notice in a text with these shingles."""
        if not len(found):
            return
        if self.step == 1:  # a notice of one shingle is its own window, and equal when it collides
            for own, name in zip(self.shingles, self.names):
                yield from ((int(at), name, 1.0) for at in np.flatnonzero(found == own[0]))
            return
        blocks = np.minimum.reduceat(found * self.mix, np.arange(0, len(found), self.step), axis=1)
        windows = np.minimum(blocks[:, :-1], blocks[:, 1:]) if blocks.shape[1] > 1 else blocks
        for number, (own, name) in enumerate(zip(self.shingles, self.names)):
            hits = np.flatnonzero((windows == self.minima[:, number, None]).any(0))
            for run in np.split(hits, np.flatnonzero(np.diff(hits) > 2) + 1) if len(hits) else []:  # windows that touch
                start = int(run[0]) * self.step
                inside = found[start:(int(run[-1]) + 2) * self.step]
                shared = np.flatnonzero(np.isin(inside, own))
                least = math.ceil(MIN_CONTAINMENT * len(own) - 1e-9)
                for at, distinct in separate_copies((start + shared).tolist(), inside[shared].tolist(), self.whole[number], least, 2 * self.step):
                    yield at, name, distinct / len(own)


def clean_words(text: bytes) -> list[bytes]:
    return text.translate(LETTERS).split()


def notice_groups(notices: dict[str, str]) -> list[NoticeGroup]:
    groups: dict[tuple[int, int], dict[str, np.ndarray]] = {}
    for name, text in notices.items():
        words = clean_words(text.encode())
        size = min(SHINGLE_WORDS, len(words))
        own = shingles(words, size)
        groups.setdefault((size, 1 << (len(own) - 1).bit_length()), {})[name] = own
    return [NoticeGroup(size, step, own) for (size, step), own in groups.items()]


def license_notices(text: Column, notices: dict[str, str] = LICENSE_NOTICES) -> Column:
    """List of the notices in each text: ``first_word`` (counted from 0), ``notice`` and ``containment``."""
    kind = pa.list_(pa.struct([("first_word", pa.int64()), ("notice", pa.string()), ("containment", pa.float64())]))

    @F.arrow_udf("array<struct<first_word: bigint, notice: string, containment: double>>")
    def scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        groups = notice_groups(notices)
        sizes = {g.size for g in groups}
        for texts in batches:
            rows = []
            for text in texts:
                words = clean_words(text.as_buffer().to_pybytes()) if text.is_valid else []
                by_size = {n: shingles(words, n) for n in sizes}
                found = sorted(x for g in groups for x in g.find(by_size[g.size]))
                rows.append([dict(zip(("first_word", "notice", "containment"), x)) for x in found])
            yield pa.array(rows, kind)

    return scanned(text)


def scan_licenses(documents: DataFrame, notices: dict[str, str] = LICENSE_NOTICES) -> DataFrame:
    """``doc_id``, ``n_notices`` and ``notices`` of every document."""
    found = documents.select("doc_id", license_notices(F.col("text"), notices).alias("notices"))
    return found.select("doc_id", F.size("notices").alias("n_notices"), "notices")
