"""Rule-based quality filter that measures how much of a text repeats itself.

Words are runs of characters other than ASCII white space. Every word gets a 64-bit hash; rolling
hashes of several n-gram lengths then show which word positions lie inside an n-gram that occurs twice
or more, and the characters at those positions are counted. A duplicated (n+1)-gram starts with a
duplicated n-gram, so each length only looks at the positions that survived the one before it.

Defined results for odd rows: a null text counts as having no words, an empty text has all counts at
zero, and both fail the base rules. Each input row gives one output row, repeated rows included.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
ROLL = np.uint64(0x9E3779B97F4A7C15)
SCORE_TYPE = (
    "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, "
    "n_repeat_words: bigint, base_failed: boolean, kept: boolean, dup_line_chars: bigint, "
    "dup_ngram_chars: map<int, bigint>>"
)


@dataclass(frozen=True)
class QualityLimits:
    """Limits above which a text is rejected.

    Shares are of the characters inside words, and count repeats without their first occurrence, so
    that a short text may carry one line twice.
    """

    min_words: int = 50
    max_repeat_word_pct: int = 50
    max_symbols_per_word: float = 0.25
    max_dup_line_share: float = 0.20
    max_dup_ngram_share: dict[int, float] = field(default_factory=lambda: {5: 0.20, 7: 0.20, 10: 0.20})


def word_lengths(words: list[bytes]) -> np.ndarray:
    """Code points of each UTF-8 word."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    joined = b"".join(words)
    if joined.isascii():
        return sizes
    follows = (np.frombuffer(joined, np.uint8) & 0xC0) == 0x80
    before = np.concatenate([[0], np.cumsum(follows)])
    ends = np.cumsum(sizes)
    return sizes - (before[ends] - before[ends - sizes])


def covered_words(starts: np.ndarray, width: int, n_words: int) -> np.ndarray:
    """Which words lie inside one of the windows of ``width`` words that begin at ``starts``."""
    steps = np.zeros(n_words + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + width, -1)
    return np.cumsum(steps[:-1]) > 0


def duplicated_positions(words: list[bytes], lengths: list[int]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, which words lie inside an n-gram that occurs at least twice.

    The first array counts every occurrence, the second only those after the first one.
    """
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    covered: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    rolled, width = hashes, 1
    starts = np.arange(len(words))
    for n in sorted(lengths):
        while width < n:
            rolled = rolled[:-1] * ROLL + hashes[width:] if len(rolled) else rolled
            width += 1
        starts = starts[starts < len(rolled)]
        values = rolled[starts]
        order = np.argsort(values, kind="stable")
        same = values[order][1:] == values[order][:-1]
        later = order[1:][same]
        again = starts[later]
        starts = starts[np.union1d(later, order[:-1][same])]
        covered[n] = covered_words(starts, n, len(words)), covered_words(again, n, len(words))
    return covered


def measure(text: bytes, limits: QualityLimits) -> dict:
    """All counts and the verdict for one UTF-8 text."""
    words = text.split()  # on bytes this splits at ASCII white space only
    sizes = word_lengths(words)
    chars = int(sizes.sum())
    symbols = len(text) - len(text.translate(None, SYMBOLS))

    seen: set[bytes] = set()
    dup_lines = dup_line_chars = 0
    for line in text.split(b"\n"):
        if line in seen:
            dup_lines += 1
            dup_line_chars += len(b"".join(line.split()).decode("utf-8", "replace"))
        elif line.strip():
            seen.add(line)

    covered = duplicated_positions(words, [3, *limits.max_dup_ngram_share])
    repeat_words = int(covered[3][0].sum())
    ngram_chars = {n: int(sizes[covered[n][1]].sum()) for n in limits.max_dup_ngram_share}
    base_failed = len(words) < limits.min_words or 100 * repeat_words > limits.max_repeat_word_pct * len(words)
    kept = (
        not base_failed
        and symbols <= limits.max_symbols_per_word * len(words)
        and dup_line_chars <= limits.max_dup_line_share * chars
        and all(ngram_chars[n] <= share * chars for n, share in limits.max_dup_ngram_share.items())
    )
    return {
        "n_words": len(words), "word_chars": chars, "n_symbols": symbols, "n_dup_lines": dup_lines,
        "n_repeat_words": repeat_words, "base_failed": base_failed, "kept": kept,
        "dup_line_chars": dup_line_chars, "dup_ngram_chars": list(ngram_chars.items()),
    }


def quality_measures(text: Column, limits: QualityLimits = QualityLimits()) -> Column:
    """Struct column with the counts and the verdict of each text."""
    fields = pa.struct([
        ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
        ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()), ("kept", pa.bool_()),
        ("dup_line_chars", pa.int64()), ("dup_ngram_chars", pa.map_(pa.int32(), pa.int64())),
    ])

    @F.arrow_udf(SCORE_TYPE)
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([measure(t.as_buffer().to_pybytes() if t.is_valid else b"", limits) for t in texts], fields)

    return score(text)


def score_quality(documents: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """``doc_id`` with one column for each count, and ``kept``."""
    return documents.select("doc_id", quality_measures(F.col("text"), limits).alias("m")).select("doc_id", "m.*")


def keep_good_documents(documents: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The rows whose text passes every rule, with all their columns."""
    return documents.filter(quality_measures(documents["text"], limits)["kept"])
