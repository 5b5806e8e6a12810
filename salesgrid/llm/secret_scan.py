"""Secrets in texts: fixed formats, and random strings that a tokenizer splits into very short pieces.

A byte-pair vocabulary has long pieces for whatever people write often, so words, names and paths take few
tokens. Keys and passwords are random and match no long piece. A string that mixes letters with digits, or lower
with upper case, and has fewer than ``max_chars_per_token`` characters for each token is reported, unless it is a
known digest or identifier: a hexadecimal checksum, a UUID, an integrity hash or a time.

Three fixed formats are reported whatever their tokens: values assigned to a name such as ``password``, access
keys, and long hexadecimal numbers. A random string that overlaps one of them is not reported twice.

Defined results for odd rows: a null or empty text has no secrets. Each input row gives one output row.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: In the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")
#: Text that every assignment holds, in lower case; most documents hold none of it.
NAMES = (b"passw", b"secret", b"token", b"api")
ASSIGN = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
HEX = re.compile(rb"[0-9a-f]{24,}")
LEAST_VALUE = 6
LEAST_RANDOM = 20
CANDIDATE = re.compile(rb"[A-Za-z0-9+/_=-]{%d,}" % LEAST_RANDOM)
KNOWN = re.compile(
    rb"[0-9a-fA-F]+"
    rb"|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    rb"|sha(1|256|384|512)-[A-Za-z0-9+/]+=*"
    rb"|[0-9]{4}-?[0-9]{2}-?[0-9]{2}[T_-]?[0-9-]*Z?"
    rb"|[0-9+/_=-]+")
CASES = (re.compile(rb"[a-z]"), re.compile(rb"[A-Z]"), re.compile(rb"[0-9]"))
#: How the vocabulary splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPANS = "array<struct<kind: int, start: int, end: int>>"


@lru_cache(maxsize=1)
def encoding_of(ranks: bytes):
    """One tokenizer for each Python worker, kept between its tasks."""
    import tiktoken

    lines = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, special_tokens={}, mergeable_ranks={base64.b64decode(t): int(r) for t, r in lines})


def is_random(found: bytes, encoding, max_chars_per_token: float) -> bool:
    """Whether a candidate looks like a key and is no known digest or identifier."""
    if KNOWN.fullmatch(found) or sum(bool(case.search(found)) for case in CASES) < 2:
        return False
    return len(found) < max_chars_per_token * len(encoding.encode_ordinary(found.decode()))


def secrets_in(text: bytes, encoding, max_chars_per_token: float) -> list[tuple[int, int, int]]:
    """Kind, start and end of each secret of a UTF-8 text, in bytes."""
    spans = []
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        spans += [(0, *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= LEAST_VALUE]
    if b"AKIA" in text:
        spans += [(1, *m.span()) for m in ACCESS.finditer(text)]
    spans += [(2, *m.span()) for m in HEX.finditer(text)]
    fixed = list(spans)
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        if not any(a < end and start < b for _, a, b in fixed) and is_random(m[0], encoding, max_chars_per_token):
            spans.append((3, start, end))
    return sorted(spans, key=lambda s: (s[1], s[0]))


def in_characters(text: bytes, spans: list[tuple[int, int, int]]) -> list[dict]:
    """The spans counted in code points."""
    if spans and not text.isascii():
        before = np.append(0, np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))
        spans = [(kind, int(before[a]), int(before[b])) for kind, a, b in spans]
    return [{"kind": kind, "start": a, "end": b} for kind, a, b in spans]


def read_ranks(spark: SparkSession, ranks_file: str) -> Broadcast:
    """The vocabulary file, for all executors; its size is fixed."""
    with open(ranks_file, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def secrets(text: Column, ranks: Broadcast, max_chars_per_token: float = 2.2) -> Column:
    """Kind (a place in ``KINDS``), start and end of every secret of each text, in code points."""
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(SPANS)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = encoding_of(ranks.value)
        for texts in batches:
            whole = (t.as_buffer().to_pybytes() if t.is_valid else b"" for t in texts)
            yield pa.array([in_characters(t, secrets_in(t, encoding, max_chars_per_token)) for t in whole], kind)

    return found(text)


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def secret_report(documents: DataFrame, ranks_file: str, max_chars_per_token: float = 2.2) -> DataFrame:
    """``doc_id``, counts of the fixed formats, a digest of their spans, and all spans as text."""
    ranks = read_ranks(documents.sparkSession, ranks_file)
    scanned = documents.select("doc_id", secrets(F.col("text"), ranks, max_chars_per_token).alias("found"))
    fixed = F.filter("found", lambda s: s["kind"] < 3)
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size("found") - F.size(F.array_remove(kinds, n))).cast("bigint").alias(f"n_{kind}") for n, kind in enumerate(KINDS[:3])]
    return scanned.select("doc_id", *counts, F.sha2(written(fixed), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))
