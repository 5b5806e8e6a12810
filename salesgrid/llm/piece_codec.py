"""Encoding and decoding with the vocabulary of a SentencePiece BPE model, as a streaming Viterbi search.

Byte-pair merging gives every beginning of a text exactly one last piece: the one that is stable next to
the last piece of the text before it. So the search keeps one back-pointer for each position. A later piece
can only begin within the longest piece's length of the current position, hence only the paths that end
there survive; as soon as they all pass one boundary, the ids before it are final and are given out. The
window therefore stays small however long the text is. No piece holds a space after another character, so
every space is such a boundary, and the ids between two of them are remembered for the next time.

Defined results for odd rows: a null text gives null ids and a null text again, an empty one no ids. The
character U+2581 stands for a space in these vocabularies and decodes to one. Characters outside the
vocabulary are written as bytes.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
CHUNK = re.compile(" [ ]*[^ ]+| +$")
#: Letters and other characters, each with the spaces before them.
RUN = regex.compile(r" *\p{L}+| *[^\p{L} ]+| +")
REMEMBERED_CHUNKS = 300_000
REMEMBERED_PAIRS = 500_000


class PieceDecoder:
    """The written form of every piece."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        read = SentencePieceProcessor(model_proto=model)
        written = [b"" if read.is_control(i) or read.is_unknown(i) else bytes([int(read.id_to_piece(i)[1:-1], 16)]) if read.is_byte(i)
                   else read.id_to_piece(i).replace(SPACE, " ").encode() for i in range(read.get_piece_size())]
        self.written = pa.array(written, pa.large_binary())

    def decode(self, lists: pa.ListArray) -> list[str | None]:
        """Text of each list of ids; the pieces of all lists are put together at once."""
        pieces = self.written.take(lists.flatten())
        ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        at = np.concatenate([[0], np.cumsum(pc.binary_length(pieces).to_numpy(zero_copy_only=False), dtype=np.int64)])[np.append(0, ends)]
        whole = b"".join(pieces.buffers()[2:])[:at[-1]] if len(pieces) else b""
        texts = [whole[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(at[:-1], at[1:])]
        return [text if known else None for text, known in zip(texts, lists.is_valid().to_pylist())]


class PieceCodec(dict):
    """Maps chunks of text, each after a space that is left out, to their ids as 32-bit numbers."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        read = SentencePieceProcessor(model_proto=model)
        ids = range(read.get_piece_size())
        self.bytes = {int(read.id_to_piece(i)[1:-1], 16): i for i in ids if read.is_byte(i)}
        special = {i for i in ids if read.is_byte(i) or read.is_control(i) or read.is_unknown(i)}
        if any(read.get_score(i) % 1 for i in ids if i not in special):
            raise ValueError("the scores are no merge ranks: only BPE vocabularies can be used")
        self.ids = {read.id_to_piece(i).replace(SPACE, " "): i for i in ids if i not in special}
        self.scores = {p: read.get_score(i) for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        #: Beginnings of pieces, and whether they are pieces themselves.
        self.beginnings = {p[:n]: p[:n] in self.ids for p in self.ids for n in range(1, len(p) + 1)}
        self.runs_apart = all(map(RUN.fullmatch, self.ids))  # then no piece reaches from one run into the next
        self.runs: dict[str, bytes] = {}
        self.unknown = read.unk_id()
        self.stable: dict[str, dict[str, bool]] = defaultdict(dict)
        self.pairs = 0

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text: the best-scored neighbours merge first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, before: str, piece: str) -> bool:
        """Whether ``piece`` stays whole after ``before`` ("" at the start of a text)."""
        self.pairs += 1
        if self.pairs > REMEMBERED_PAIRS:
            self.pairs = 0
            for known in self.stable.values():
                known.clear()
        fits = self.stable[before][piece] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return fits

    def stream(self, text: str) -> Iterator[str]:
        """Pieces of ``text``, each given out once no later character can change it."""
        n, base, window = len(text), 0, 4 * self.longest
        last = [""] * (min(n, window + self.longest) + 1)  # the last piece of every beginning, from `base` on
        beginnings, stable = self.beginnings, self.stable
        for start in range(n):
            before = last[start - base]
            known = stable[before]
            for end in range(start + 1, n + 1):
                piece = text[start:end]
                whole = beginnings.get(piece)
                if whole or end == start + 1:  # a character outside the vocabulary stands alone
                    if (fits := known.get(piece)) is None:
                        fits = self.fits(before, piece)
                    if fits:
                        last[end - base] = piece
                if whole is None:
                    break
            if start - base == window - 1:
                boundary = self._common_boundary(last, window)
                yield from self._path(last, boundary)
                base += boundary
                last = last[boundary:] + [""] * boundary
        yield from self._path(last, n - base)

    def _common_boundary(self, last: list[str], at: int) -> int:
        """The latest boundary on all surviving paths: to position ``at``, and to those that pieces reach past it."""
        ends = {end for end in range(at, len(last)) if last[end]}
        while len(ends) > 1:
            end = max(ends)
            ends.remove(end)
            ends.add(end - len(last[end]))
        return ends.pop()

    @staticmethod
    def _path(last: list[str], end: int) -> list[str]:
        pieces = []
        while end > 0:
            pieces.append(last[end])
            end -= len(last[end])
        return pieces[::-1]

    def __missing__(self, chunk: str) -> bytes:
        first, *runs = RUN.findall(" " + chunk) if self.runs_apart else [" " + chunk]
        ids = (runs and self.get(first[1:])) or self._ids(first)
        if runs:
            if len(first) <= 4 * self.longest:
                self[first[1:]] = ids  # the chunk up to its first mark is often a word that comes alone too
            ids += b"".join(self.runs.get(run) or self._ids(run, self.runs) for run in runs)
        if len(chunk) <= 4 * self.longest:
            self[chunk] = ids
        return ids

    def _ids(self, run: str, known: dict[str, bytes] | None = None) -> bytes:
        found = array("i")
        for piece in self.stream(run):
            if (number := self.ids.get(piece)) is not None:
                found.append(number)
            else:
                found.extend(self.bytes.get(b, self.unknown) for b in piece.encode())
        ids = found.tobytes()
        if known is not None and len(run) <= 4 * self.longest:
            known[run] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) + len(self.runs) > REMEMBERED_CHUNKS:
            self.clear()
            self.runs.clear()
        text = text.replace(SPACE, " ")
        if not text:
            return b""
        single = "  " not in text and text[0] != " " and text[-1] != " "
        chunks = text.split(" ") if single else [c[1:] for c in CHUNK.findall(" " + text)]
        return b"".join(map(self.__getitem__, chunks))


@lru_cache(maxsize=1)
def codec_of(model: bytes) -> PieceCodec:
    """One codec for each Python worker, kept between its tasks."""
    return PieceCodec(model)


@lru_cache(maxsize=1)
def decoder_of(model: bytes) -> PieceDecoder:
    return PieceDecoder(model)


def read_model(spark: SparkSession, model_file: str) -> Broadcast:
    """The vocabulary file, for all executors; its size is fixed."""
    with open(model_file, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def ids_of(codec: PieceCodec, texts: pa.Array) -> pa.ListArray:
    """Piece ids of each text, null for a null text."""
    found = [codec.encode(t.as_py() or "") for t in texts]
    ends = np.cumsum([0, *(len(f) // 4 for f in found)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)), mask=texts.is_null())


def encode(text: Column, model: Broadcast) -> Column:
    """Piece ids of each text."""

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_of(model.value)
        for texts in batches:
            yield ids_of(codec, texts)

    return encoded(text)


def encode_and_check(text: Column, model: Broadcast) -> Column:
    """Struct column with the ``piece_ids`` of each text and whether decoding them restores it (``restored``).

    Both steps run in one Python worker. As two columns they would take two workers for each task, and as Spark
    hands workers on between tasks, every one of them would come to remember the words of the encoder.
    """

    @F.arrow_udf("struct<piece_ids: array<int>, restored: boolean>")
    def checked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec, decoder = codec_of(model.value), decoder_of(model.value)
        for texts in batches:
            ids = ids_of(codec, texts)
            restored = [text == given.as_py() for text, given in zip(decoder.decode(ids), texts)]
            yield pa.StructArray.from_arrays([ids, pa.array(restored, pa.bool_())], ["piece_ids", "restored"])

    return checked(text)


def decode(ids: Column, model: Broadcast) -> Column:
    """Text of each list of piece ids."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = decoder_of(model.value)
        for lists in batches:
            yield pa.array(decoder.decode(lists), pa.string())

    return decoded(ids)
