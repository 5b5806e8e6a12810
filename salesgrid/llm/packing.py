"""Packing of tokenized documents into training sequences of a fixed length.

A document becomes its token ids plus an end token. Longer documents are cut into pieces of a full
sequence; only the last piece may be shorter. Pieces are then packed by best-two-fit: a sequence is
filled greedily with the largest piece that fits, and when nothing fits its gap, its smallest piece is
given back if two unpacked pieces fill the expanded gap more tightly.

Pieces are dealt by a hash into groups of about ``GROUP_PIECES``, which are packed on their own. Each
group leaves about one sequence badly filled, whatever the size of the corpus.

Defined results for odd rows: a null or empty text is the end token alone, a repeated row is packed as often
as it occurs, and so is a row without an id.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import normalize
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesgrid.llm.storage import stored

END_ID = 1
SEQUENCE_TOKENS = 4096
GROUP_PIECES = 100_000
REMEMBERED_WORDS = 1_000_000
PIECES = "array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>"


def byte_alphabet() -> dict[int, str]:
    """The printable character that byte-level tokenizers write for each byte."""
    shown = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordTokenizer(dict):
    """Token ids of whole texts by a lower-casing byte-level tokenizer that splits words before merging.

    It maps every run of characters between white space (lower case, UTF-8) to its ids (little-endian
    unsigned 32-bit) and remembers them, as most words of a corpus recur; past ``REMEMBERED_WORDS`` it
    starts anew. Texts that spell one of the special tokens go through the tokenizer as a whole.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.parts: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(definition)
        pattern = json.loads(definition)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        # Python counts U+001C to U+001F as white space, the tokenizer does not
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.merge = self.tokenizer.model.tokenize
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.alphabet = byte_alphabet()

    def __missing__(self, run: bytes) -> bytes:
        ids = self[run] = b"".join(self.parts.get(word) or self._part(word) for word in self.words.findall(run.decode()))
        return ids

    def _part(self, word: str) -> bytes:
        written = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.alphabet)
        ids = self.parts[word] = array("I", [t.id for t in self.merge(written)]).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        if any(map(text.__contains__, self.special)):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self) + len(self.parts) > REMEMBERED_WORDS:
            self.clear()
            self.parts.clear()
        # the tokenizer lowers letters one by one, without the other form that Python gives a final sigma
        lowered = normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
        return b"".join(map(self.__getitem__, lowered.encode().split()))


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for each Python worker, kept between its tasks."""
    return WordTokenizer(definition)


def cut(ids: bytes, most: int) -> list[dict]:
    """Pieces of at most ``most`` tokens, from 4 bytes a token."""
    return [
        {"piece": i, "start": i * most, "length": len(part := ids[at:at + 4 * most]) // 4, "ids_crc32": crc32(part)}
        for i, at in enumerate(range(0, len(ids), 4 * most))
    ]


def tokenized_pieces(documents: DataFrame, tokenizer_file: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every piece of every document."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())  # a fixed vocabulary, under 2 MB
    end = END_ID.to_bytes(4, "little")

    @F.arrow_udf(PIECES)
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))
        tokenizer = word_tokenizer(definition.value)
        for texts in batches:
            yield pa.array([cut(tokenizer.encode(t.as_py() or "") + end, most) for t in texts], kind)

    return documents.select("doc_id", F.inline(pieces("text")))


def best_two_fit(lengths: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece.

    The lengths still unpacked are the set bits of an integer, so the largest that fits a gap, and two
    that fill one exactly, are found with a few operations on whole integers.
    """
    left = np.bincount(lengths, minlength=most + 1).tolist()
    free = sum(1 << n for n, count in enumerate(left) if count)
    mirrored = sum(1 << (most - n) for n, count in enumerate(left) if count)
    placed: list[tuple[int, int, int]] = []  # length, sequence, offset

    def take(n: int, by: int = 1) -> None:
        nonlocal free, mirrored
        left[n] -= by
        if left[n] == (0 if by > 0 else 1):
            free ^= 1 << n
            mirrored ^= 1 << (most - n)

    def two_for(gap: int, better_than: int) -> tuple[int, int] | None:
        for total in range(gap, better_than, -1):
            halves = free & (mirrored >> (most - total)) & ((2 << (total // 2)) - 1)
            while halves:
                n = halves.bit_length() - 1
                if 2 * n != total or left[n] > 1:
                    return n, total - n
                halves ^= 1 << n
        return None

    sequence = 0
    while free:
        inside, gap = [], most
        while gap and (fits := free & ((2 << gap) - 1)):
            n = fits.bit_length() - 1
            take(n)
            inside.append(n)
            gap -= n
        if gap and free and (two := two_for(gap + inside[-1], inside[-1])):
            take(inside.pop(), -1)
            for n in two:
                take(n)
                inside.append(n)
        offset = 0
        for n in inside:
            placed.append((n, sequence, offset))
            offset += n
        sequence += 1

    plan = np.array(placed, np.int64).reshape(-1, 3)
    plan = plan[np.argsort(plan[:, 0], kind="stable")]
    where = np.empty((len(lengths), 2), np.int64)
    where[np.argsort(lengths, kind="stable")] = plan[:, 1:]
    return where[:, 0], where[:, 1]


def pack_documents(documents: DataFrame, tokenizer_file: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and its ``offset`` in that sequence."""
    pieces = stored(tokenized_pieces(documents, tokenizer_file, most), "pieces")
    groups = -(-pieces.count() // GROUP_PIECES) or 1

    def pack(group: pa.Table) -> pa.Table:
        sequence, offset = best_two_fit(group["length"].to_numpy(), most)
        sequence += group["group"][0].as_py() << 32
        return group.drop_columns("group").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    kind = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    return dealt.groupBy("group").applyInArrow(pack, kind)
