"""Toxicity scores by the nearest labelled examples.

Texts are TF-IDF vectors over the words of the examples, each cut to its first letters, so that inflected forms of a
slur count as one term; terms that tell toxic examples from others weigh more. The nearest examples by
cosine are found exactly in an inverted index. The lists of all rare terms are read first. Common terms are cut into
blocks of examples, and the largest weight of each in a block bounds what they can still add to a cosine there, so
only the blocks that may hold one of the nearest examples are read. Each neighbour votes for its label with its
similarity, and a logistic curve fitted to the examples' own leave-one-out votes turns the share into a
probability.

Defined results for odd rows: a text without any term of an example (null and empty ones too) has no
neighbours and gets the probability of such examples. Without labelled examples every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesgrid.llm.labelled import is_held_out, labelled_sample

FOLDS, HELD_OUT = 4, 2
MAX_EXAMPLES = 12_000
SMOOTHING = 4.0
LEAST_WEIGHT = 0.01
NEIGHBOURS = 15
BLOCK = 512
#: Terms in more than this share of the examples are common.
COMMON = 1 / 16
#: Texts that are searched for together.
TOGETHER = 256
#: More than single precision can change a cosine by.
ROUNDING = 1e-5
#: Letters of a word that count.
STEM = 6
#: Lowers ASCII letters and turns other ASCII characters but digits into spaces.
LETTERS = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


def terms_of(text: str | None) -> list[str]:
    """The words of a text in order, each cut to its stem."""
    return [word[:STEM] for word in (text or "").encode().translate(LETTERS).decode().split()]


def terms_of_examples(sample: DataFrame) -> pa.Table:
    """Each ``term`` of the examples with the number of them that hold it (``n``) and of the toxic ones among these (``a``)."""

    @F.arrow_udf("array<string>")
    def terms(texts: pa.Array) -> pa.Array:
        return pa.array([list(set(terms_of(x))) for x in texts.to_pylist()], pa.list_(pa.string()))

    counted = sample.select("label", F.explode(terms("text")).alias("term")).groupBy("term").agg(
        F.sum("label").alias("a"), F.count("*").alias("n"))
    return counted.toArrow().sort_by("term")


def term_weights(n: np.ndarray, a: np.ndarray, rows: int, ones: int) -> np.ndarray:
    """Inverse document frequency times how far the label's odds among a term's examples are from those of all.

    The odds are smoothed by ``SMOOTHING`` examples of the usual mix, so a term seen a few times only counts
    a little and none is left out.
    """
    usual = (ones + 0.5) / (rows + 1)
    odds = (a + SMOOTHING * usual) / (n - a + SMOOTHING * (1 - usual))
    return (np.log((1 + rows) / (1 + n)) + 1) * (LEAST_WEIGHT + np.abs(np.log(odds * (1 - usual) / usual)))


@dataclass
class Vocabulary:
    """Terms with their weights."""

    number: dict[str, int]
    weight: np.ndarray

    def counts(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the text's known terms, and how often each occurs."""
        terms = terms_of(text)
        found = np.fromiter(map(self.number.get, terms, repeat(-1)), np.int32, len(terms))
        return np.unique(found[found >= 0], return_counts=True)

    def weighted(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of terms and their TF-IDF weights, of length one."""
        weights = (1 + np.log(counts)) * self.weight[ids]
        return ids, weights / np.sqrt(weights @ weights) if len(ids) else weights

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        return self.weighted(*self.counts(text))


def places(cuts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all entries of these ``rows`` in a list cut at ``cuts``, and how many each row has."""
    starts = cuts[rows]
    sizes = cuts[rows + 1] - starts
    ends = np.cumsum(sizes)
    at = np.repeat(starts - ends + sizes, sizes)
    at += np.arange(len(at))
    return at, sizes


class BlockMaxIndex:
    """Exact nearest examples by cosine; examples are numbered as given.

    Most terms are rare and have a list of the examples that hold them. The few that stand in many examples are
    kept as columns of weights, cut into blocks of examples.
    """

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], terms: int) -> None:
        self.size = len(vectors)
        sizes = [len(ids) for ids, _ in vectors]
        self.own_cuts = np.append(0, np.cumsum(sizes, dtype=np.int64))
        self.own_terms = np.concatenate([ids for ids, _ in vectors] or [np.empty(0)], dtype=np.int32, casting="unsafe")
        self.own_weights = np.concatenate([w for _, w in vectors] or [np.empty(0)], dtype=np.float32, casting="unsafe")
        examples = np.repeat(np.arange(self.size, dtype=np.int32), sizes)
        common = np.flatnonzero(np.bincount(self.own_terms, minlength=terms) > COMMON * self.size)
        self.column = np.full(terms, -1, np.int32)
        self.column[common] = np.arange(len(common))
        column = self.column[self.own_terms]
        self.columns = np.zeros((self.size, len(common)), np.float32)
        self.columns[examples[column >= 0], column[column >= 0]] = self.own_weights[column >= 0]
        self.starts = np.arange(0, self.size, BLOCK)
        self.most = np.maximum.reduceat(self.columns, self.starts, axis=0) if self.size else self.columns
        rare = np.flatnonzero(column < 0)
        rare = rare[np.argsort(self.own_terms[rare], kind="stable")]
        self.examples, self.weights = examples[rare].astype(np.int64), self.own_weights[rare]
        self.cuts = np.searchsorted(self.own_terms[rare], np.arange(terms + 1))
        self.asked = np.zeros(terms)  # weights of the text in search, and zeros between searches

    def cosines(self, near: np.ndarray, ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Cosines of these examples with the text, in full precision."""
        self.asked[ids] = weights
        at, sizes = places(self.own_cuts, near)
        products = self.asked.take(self.own_terms.take(at))
        products *= self.own_weights.take(at)
        found = np.bincount(np.repeat(np.arange(len(near)), sizes), products, len(near))
        self.asked[ids] = 0
        return found

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]], k: int, but: list[int] | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text the ``k`` examples with the highest positive cosines, ties to smaller numbers.

        ``but`` may name one example for each text that is left out.
        """
        if not self.size or not texts:
            return [(np.empty(0, np.int64), np.empty(0)) for _ in texts]
        asked = np.zeros((len(texts), self.columns.shape[1]), np.float32)
        score = np.empty((len(texts), self.size), np.float32)
        for row, (ids, weights) in enumerate(texts):
            column = self.column[ids]
            rare = column < 0
            asked[row, column[~rare]] = weights[~rare]
            at, sizes = places(self.cuts, ids[rare])
            products = np.repeat(weights[rare], sizes)
            products *= self.weights.take(at)
            score[row] = np.bincount(self.examples.take(at), products, self.size)
        if but:
            score[np.arange(len(texts)), but] = -np.inf
        bound = np.maximum.reduceat(score, self.starts, axis=1) + asked @ self.most.T
        first, least = bound.argmax(1), np.zeros(len(texts), np.float32)

        def read(block: int, rows: np.ndarray) -> None:
            part = slice(block * BLOCK, (block + 1) * BLOCK)
            found = score[rows, part] + asked[rows] @ self.columns[part].T
            score[rows, part] = found
            if found.shape[1] >= k:
                least[rows] = np.maximum(least[rows], np.partition(found, -k, axis=1)[:, -k])

        for block in np.unique(first):  # the most promising block of each text sets the bar
            read(block, np.flatnonzero(first == block))
        for block in range(len(self.starts)):
            open_rows = bound[:, block] >= least - ROUNDING
            read(block, np.flatnonzero(open_rows & (first != block)))
            score[~open_rows & (first != block), block * BLOCK:(block + 1) * BLOCK] = -np.inf
        if k < self.size:
            least = np.maximum(least, np.partition(score, -k, axis=1)[:, -k])
        found = []
        for row, (ids, weights) in enumerate(texts):
            near = np.flatnonzero(score[row] >= least[row] - ROUNDING)
            cosine = self.cosines(near, ids, weights)
            best = np.lexsort((near, -cosine))[:k]
            best = best[cosine[best] > 0]
            found.append((near[best], cosine[best]))
        return found


def fit_curve(share: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from vote share to probability, lightly regularized."""
    x, w = np.stack([share, np.ones(len(share))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (label - p) - 0.1 * w)
        w += step
        if abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


class Examples:
    """Labelled examples with their index.

    Only the terms of each example and their counts are sent to the workers, which build the index when they first
    need it: that is a fraction of its size.
    """

    def __init__(self, vocabulary: Vocabulary, ids: np.ndarray, labels: np.ndarray, ends: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> None:
        self.vocabulary, self.ids, self.labels = vocabulary, ids, labels
        self.ends, self.terms, self.counts = ends, terms, counts

    def __reduce__(self) -> tuple:
        return Examples, (self.vocabulary, self.ids, self.labels, self.ends, self.terms, self.counts)

    @cached_property
    def index(self) -> BlockMaxIndex:
        parts = zip(np.split(self.terms, self.ends[:-1]), np.split(self.counts, self.ends[:-1])) if len(self.ids) else ()
        return BlockMaxIndex([self.vocabulary.weighted(t, c.astype(float)) for t, c in parts], len(self.vocabulary.weight))

    def nearest(self, texts: pa.Array, but: list[int] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Neighbours of each text and their cosines; ``but`` may name an example to leave out for each."""
        for i in range(0, len(texts), TOGETHER):
            some = [self.vocabulary.vector(t) for t in texts[i:i + TOGETHER].to_pylist()]
            yield from self.index.nearest(some, NEIGHBOURS, but and but[i:i + TOGETHER])

    def share(self, near: np.ndarray, cosine: np.ndarray) -> float | None:
        """Share of the neighbours' votes that say toxic."""
        return float(cosine @ self.labels[near] / cosine.sum()) if len(near) else None


@dataclass
class ToxicityModel:
    """Examples in the workers, and the curve from vote shares to probabilities."""

    examples: Broadcast
    curve: tuple[float, float]
    without_terms: float

    def score(self, texts: pa.Array) -> Iterator[dict]:
        """Probability of each text, and the nearest examples behind it."""
        examples, (slope, offset) = self.examples.value, self.curve
        for near, cosine in examples.nearest(texts):
            evidence = [{"doc_id": int(examples.ids[i]), "similarity": float(c), "label": int(examples.labels[i])} for i, c in zip(near[:3], cosine)]
            score = float(1 / (1 + np.exp(-slope * examples.share(near, cosine) - offset))) if evidence else self.without_terms
            yield {"score": score, "evidence": evidence}


def read_examples(sample: DataFrame, vocabulary: Vocabulary) -> Examples:
    """The examples as lists of terms, ordered so that neighbours in the index share their strongest term."""

    kind = pa.struct([("strongest", pa.int32()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])

    @F.arrow_udf("struct<strongest: int, terms: array<int>, counts: array<int>>")
    def counted(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            terms, counts = vocabulary.counts(text)
            strongest = int(terms[np.argmax(vocabulary.weighted(terms, counts)[1])]) if len(terms) else -1
            rows.append({"strongest": strongest, "terms": terms, "counts": counts})
        return pa.array(rows, kind)

    found = sample.select("doc_id", "label", counted("text").alias("c")).select("doc_id", "label", "c.*").orderBy("strongest", "doc_id").toArrow()
    counts = [c.flatten().to_numpy() for c in found["counts"].chunks]
    small = np.min_scalar_type(max((c.max(initial=0) for c in counts), default=0))
    return Examples(
        vocabulary, found["doc_id"].to_numpy(), found["label"].to_numpy().astype(float),
        np.cumsum(np.concatenate([np.empty(0, np.int64), *(c.value_lengths().to_numpy() for c in found["terms"].chunks)]), dtype=np.int64),
        np.concatenate([np.empty(0, np.int32), *(c.flatten().to_numpy() for c in found["terms"].chunks)]),
        np.concatenate([np.empty(0, small), *(c.astype(small) for c in counts)]),
    )


def fit_toxicity(documents: DataFrame, labels: DataFrame, most: int = MAX_EXAMPLES) -> ToxicityModel:
    """Learn from at most ``most`` labelled documents outside the held-out fold."""
    sample = labelled_sample(documents, labels, "toxic", most, FOLDS, HELD_OUT)
    counted = terms_of_examples(sample)
    rows, ones = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    weight = term_weights(counted["n"].to_numpy().astype(float), counted["a"].to_numpy().astype(float), rows, ones)
    examples = read_examples(sample, Vocabulary({t: i for i, t in enumerate(counted["term"].to_pylist())}, weight))
    place = {d: k for k, d in enumerate(examples.ids.tolist())}
    known = sample.sparkSession.sparkContext.broadcast(examples)  # `most` examples at the most
    del counted, examples

    @F.arrow_udf("double")
    def votes(ids: pa.Array, texts: pa.Array) -> pa.Array:
        others = known.value
        return pa.array([others.share(*found) for found in others.nearest(texts, [place[d] for d in ids.to_pylist()])], pa.float64())

    voted = sample.select("doc_id", "label", votes("doc_id", "text").alias("share")).toArrow().sort_by("doc_id").to_pylist()
    shares, label = [r["share"] for r in voted if r["share"] is not None], [r["label"] for r in voted if r["share"] is not None]
    empty = [r["label"] for r in voted if r["share"] is None]
    curve = fit_curve(np.array(shares), np.array(label)) if label else (0.0, 0.0)
    return ToxicityModel(known, curve, sum(empty) / (len(empty) + 1))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Struct column with the ``score`` and the ``evidence`` of each text."""
    kind = pa.struct([("score", pa.float64()), ("evidence", pa.list_(pa.struct([
        ("doc_id", pa.int64()), ("similarity", pa.float64()), ("label", pa.int32())])))])

    @F.arrow_udf("struct<score: double, evidence: array<struct<doc_id: bigint, similarity: double, label: int>>>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(list(model.score(texts)), kind)

    return scored(text)


def score_toxicity(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted, evidence`` of every document."""
    model = fit_toxicity(documents, labels)
    scored = documents.select("doc_id", is_held_out(FOLDS, HELD_OUT).alias("held_out"), toxicity(F.col("text"), model).alias("s"))
    return scored.select("doc_id", "held_out", "s.score", (F.col("s.score") >= threshold).cast("int").alias("predicted"), "s.evidence")


def drop_toxic_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows that score below ``threshold``, with all their columns."""
    return documents.filter(toxicity(documents["text"], fit_toxicity(documents, labels))["score"] < threshold)
