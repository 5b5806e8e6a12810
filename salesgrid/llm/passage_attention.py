"""Quality scores by attention over the passages of a document.

Labels mark whole documents, while what makes one good or bad may sit in a few passages. Every passage
of ``PASSAGE_WORDS`` words is encoded, a gate learned from the document labels weighs the encoded
passages, and the weighted mean is scored (gated-attention multiple-instance learning). The network is
small and trained on the Spark driver from a bounded sample; scoring covers every passage of every text.

Defined results for odd rows: a null or empty text is one passage without characters. Without labels of
both kinds every text gets the share of label 1, or 0.5 without any label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesgrid.llm.labelled import is_held_out, labelled_sample
from salesgrid.llm.quality_rules import duplicated_positions

FOLDS, HELD_OUT = 5, 0
MAX_EXAMPLES = 3_000
PASSAGE_WORDS = 100
HIDDEN = 12
STEPS = 200
#: Groups of characters whose shares describe a passage; the rest of ASCII is the last group but one.
GROUPS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", ".", ",", "!?", "'\"()-:;", "|"]
CLASSES = len(GROUPS) + 2
CLASS_OF = np.array([next((i for i, g in enumerate(GROUPS) if chr(b) in g), CLASSES - 2) for b in range(128)] + [CLASSES - 1] * 128, np.int64)


def passages(text: bytes) -> np.ndarray:
    """A row for each passage: character shares, mean word length, and the share of words seen in order before."""
    words = text.split()
    if not words:
        return np.zeros((1, CLASSES + 2), np.float32)
    firsts = np.arange(0, len(words), PASSAGE_WORDS)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    joined = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    chars = np.add.reduceat(sizes, firsts)
    passage = np.repeat(np.arange(len(firsts)) * CLASSES, chars)
    counts = np.bincount(passage + CLASS_OF[joined], minlength=len(firsts) * CLASSES).reshape(-1, CLASSES)
    again = duplicated_positions(words, [3])[3][1]
    n_words = np.diff(np.append(firsts, len(words)))
    more = [chars / n_words / 10, np.add.reduceat(again.astype(np.int64), firsts) / n_words]
    return np.column_stack([counts / chars[:, None], *more]).astype(np.float32)


@dataclass
class AttentionModel:
    """Gated attention over encoded passages; ``weights`` holds the arrays by name."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Every layer's values; ``starts`` are the first passages of the documents."""
        w, sizes = self.weights, np.diff(np.append(starts, len(x)))
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        t, g = np.tanh(h @ w["view"]), 1 / (1 + np.exp(-h @ w["gate"]))
        e = (t * g) @ w["attend"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), sizes))
        a = e / np.repeat(np.add.reduceat(e, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "p": 1 / (1 + np.exp(-(z @ w["score"] + w["score_bias"])))}

    def score(self, found: list[np.ndarray]) -> np.ndarray:
        """Probability of label 1 for each document's passages."""
        starts = np.cumsum([0, *map(len, found[:-1])])
        return self.forward((np.concatenate(found) - self.mean) / self.scale, starts)["p"]


def train(found: list[np.ndarray], labels: np.ndarray) -> AttentionModel:
    """Fit by Adam on all given documents at once, from a fixed start."""
    x = np.concatenate(found).astype(float)
    mean, scale = x.mean(0), x.std(0) + 1e-3
    x = (x - mean) / scale
    starts, sizes = np.cumsum([0, *map(len, found[:-1])]), np.array([len(f) for f in found])
    rng = np.random.default_rng(0)
    shapes = {"encode": (x.shape[1], HIDDEN), "encode_bias": (HIDDEN,), "view": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN),
              "attend": (HIDDEN,), "score": (HIDDEN,), "score_bias": (1,)}
    w = {k: rng.normal(0, 0.3, s) if "bias" not in k else np.zeros(s) for k, s in shapes.items()}
    model = AttentionModel(mean, scale, w)
    first, second = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        f = model.forward(x, starts)
        h, t, g, a = f["h"], f["t"], f["g"], f["a"]
        error = (f["p"] - labels) / len(labels)
        by_doc = np.repeat(error[:, None] * w["score"], sizes, 0)  # loss against the weighted mean, for each passage
        pull = (by_doc * h).sum(1)
        e = a * (pull - np.repeat(np.add.reduceat(a * pull, starts), sizes))
        to_t, to_g = e[:, None] * w["attend"] * g * (1 - t * t), e[:, None] * w["attend"] * t * g * (1 - g)
        to_h = (a[:, None] * by_doc + to_t @ w["view"].T + to_g @ w["gate"].T) * (1 - h * h)
        slopes = {"encode": x.T @ to_h, "encode_bias": to_h.sum(0), "view": h.T @ to_t, "gate": h.T @ to_g,
                  "attend": (t * g).T @ e, "score": f["z"].T @ error, "score_bias": error.sum(keepdims=True)}
        for k, slope in slopes.items():
            slope = slope + 1e-4 * w[k]
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope * slope
            w[k] -= 0.03 * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, most: int = MAX_EXAMPLES) -> AttentionModel | float:
    """Learn from at most ``most`` labelled documents outside the held-out fold.

    Training takes every passage of each. With labels of one kind only, their share is returned instead of a model.
    """
    sample = labelled_sample(documents, labels, "quality", most, FOLDS, HELD_OUT)

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        return pa.array([passages(t.as_buffer().to_pybytes()).tobytes() for t in texts], pa.binary())

    rows = sample.select("doc_id", "label", encoded("text").alias("x")).orderBy("doc_id").collect()
    label = np.array([r.label for r in rows], float)
    if len(set(label)) < 2:
        return float(label.mean()) if len(label) else 0.5
    return train([np.frombuffer(r.x, np.float32).reshape(-1, CLASSES + 2) for r in rows], label)


def quality(text: Column, model: AttentionModel | float) -> Column:
    """Probability that a text is of label 1."""
    if isinstance(model, float):
        return F.lit(model)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [passages(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in texts]
            yield pa.array(model.score(found) if found else [], pa.float64())

    return scored(text)


def score_quality_by_attention(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document."""
    model = fit_quality(documents, labels)
    scored = documents.select("doc_id", is_held_out(FOLDS, HELD_OUT).alias("held_out"), quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
