"""SentencePiece models of the BPE kind: texts to ids and ids to texts, exactly as the library's.

Merging pair after pair has one outcome, and it is the only row of pieces in which any two
neighbours would stay apart if they were merged alone. So a word is read from left to right: an
Aho-Corasick automaton names the longest piece at every character, a piece is taken if it stays
apart from the one before it, and else the next shorter one is tried. Where none fits, the search
steps back and marks the place as failed, so that no place fails twice.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from encore.llm.support import put, ready, slices, strings, with_fields

#: How models write a space.
SPACE = "▁"
SPACED_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
#: Distinct words that a task remembers between batches, some 100 MB at most.
REMEMBERED = 400_000
#: The score of two neighbours that no piece joins.
NO_PIECE = float("-inf")


@dataclass(frozen=True)
class Pieces:
    """What a model file holds: the scores of its pieces, and the ids of pieces and of bytes."""

    model: bytes
    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int]
    end: int


def read_pieces(path: str) -> Pieces:
    """Read a model file. It must be of the BPE kind, spell unknown characters as bytes, and have
    no pieces that users defined or switched off; others raise ``ValueError``."""
    with open(path, "rb") as file:
        model = file.read()
    own = SentencePieceProcessor(model_proto=model)
    every = range(own.get_piece_size())
    special = {i for i in every if own.is_control(i) or own.is_unknown(i) or own.is_byte(i)}
    byte_ids = [i for i in every if own.is_byte(i)]
    if len(byte_ids) != 256 or any(own.is_unused(i) for i in every):
        raise ValueError("not a model with a piece for each byte and all pieces in use")
    ids = {own.id_to_piece(i): i for i in every if i not in special}
    return Pieces(model, {p: own.get_score(i) for p, i in ids.items()}, ids, byte_ids, own.eos_id())


class Codec:
    """Encodes and decodes for one model inside a Python worker."""

    def __init__(self, pieces: Pieces):
        self.scores, self.end = pieces.scores, pieces.end
        self.normalize = SentencePieceProcessor(model_proto=pieces.model).normalize
        self.packed = {p: np.array([i], "<i4").tobytes() for p, i in pieces.ids.items()}
        self.byte_ids = np.array(pieces.byte_ids, "<i4")
        self.bytes = [b""] * (max(*pieces.ids.values(), *pieces.byte_ids, pieces.end) + 1)  # control ids stand for no text
        for piece, i in pieces.ids.items():
            self.bytes[i] = piece.replace(SPACE, " ").encode()
        for value, i in enumerate(pieces.byte_ids):
            self.bytes[i] = bytes([value])
        self.whole = any(SPACE in piece.lstrip(SPACE) for piece in self.scores)
        self.longest = ahocorasick.Automaton()
        self.shorter: dict[str, str] = {}
        for piece in self.scores:
            if self.merge(piece) == [piece]:  # merging never makes the others
                self.longest.add_word(piece, (len(piece) - 1, piece))
        for piece in self.longest:
            ends = range(len(piece) - 1, 0, -1)
            self.shorter[piece] = next((piece[:k] for k in ends if k == 1 or piece[:k] in self.longest), "")
        self.longest.make_automaton()
        self.known: dict[str, bytes] = {}
        self.apart: dict[str, dict[str, bool]] = defaultdict(dict)

    def words(self, text: str) -> list[str]:
        """Parts of a normalised text that no piece joins: words with the spaces before them.

        Where pieces reach from a character into the space behind it, a text has one part.
        """
        if self.whole:
            return [text] if text else []
        if text.startswith(SPACE) and SPACE * 2 not in text:
            return [SPACE + word for word in text.split(SPACE)[1:]]
        return SPACED_WORDS(text)

    def merge(self, text: str) -> list[str]:
        """Merge the pair with the best score, the leftmost of equals, until none is a piece."""
        parts, score = list(text), self.scores.get
        pairs = [score(a + b, NO_PIECE) for a, b in zip(parts, parts[1:])]
        while pairs and (best := max(pairs)) > NO_PIECE:
            at = pairs.index(best)
            parts[at] += parts.pop(at + 1)
            del pairs[at]
            if at < len(pairs):
                pairs[at] = score(parts[at] + parts[at + 1], NO_PIECE)
            if at:
                pairs[at - 1] = score(parts[at - 1] + parts[at], NO_PIECE)
        return parts

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both gives these two pieces again."""
        fits = self.apart[left][right] = not left or self.merge(left + right) == [left, right]
        return fits

    def split(self, word: str) -> list[str]:
        """The pieces of a word; a character outside the vocabulary is a piece of its own."""
        longest, shorter, apart = list(word), self.shorter, self.apart
        for last, (before_last, piece) in self.longest.iter(word):
            longest[last - before_last] = piece  # longer ones come later
        end = len(word)
        failed = bytearray(end + 1)
        found, at, left, piece = [], 0, "", longest[0]
        known = apart[left]
        while True:
            after = at + len(piece)
            if not failed[after]:
                fits = known.get(piece)
                if fits or fits is None and self.stay_apart(left, piece):
                    found.append(piece)
                    if after == end:
                        return found
                    at, left, piece = after, piece, longest[after]
                    known = apart[left]
                    continue
            piece = shorter.get(piece)
            while not piece:  # nothing fits here: give up the piece before
                failed[at] = 1
                piece = found.pop()
                at -= len(piece)
                left = found[-1] if found else ""
                known = apart[left]
                piece = shorter.get(piece)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed little-endian 32-bit ids of each text, with the end id."""
        if len(self.known) > REMEMBERED:
            self.known, self.apart = {}, defaultdict(dict)
        end = np.array([self.end], "<i4").tobytes()
        known, packed, out = self.known, self.packed, []
        for text in texts:
            words = self.words(self.normalize(text))
            for word in set(words).difference(known):
                known[word] = b"".join([packed.get(p) or self.byte_ids[list(p.encode())].tobytes() for p in self.split(word)])
            out.append(b"".join([known[word] for word in words]) + end)
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of these ids without the space that encoding puts before it."""
        if ids and not 0 <= min(ids) <= max(ids) < len(self.bytes):
            raise ValueError("an id is not in the vocabulary")
        data = b"".join([self.bytes[i] for i in ids])
        return data.removeprefix(b" ").decode(errors="replace")


def encode(spark: SparkSession, docs: DataFrame, model_file: str, text: str = "text", decoded: bool = False) -> DataFrame:
    """Add ``piece_ids`` (array of int, the end id last) to every row of ``docs``.

    With ``decoded``, the ids are decoded again into ``decoded``. A null text encodes as the empty
    text: the end id alone. Columns of these names that ``docs`` has already are replaced.
    """
    ready(spark)
    pieces = read_pieces(model_file)
    new = {"piece_ids": T.ArrayType(T.IntegerType())} | ({"decoded": T.StringType()} if decoded else {})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Codec(pieces)
        for batch in batches:
            for part in slices(batch, text, 3_000_000):
                packed = own.encode(strings(part, text))
                ends = np.cumsum([0, *(len(x) // 4 for x in packed)])
                ids = np.frombuffer(b"".join(packed), "<i4")
                columns = {"piece_ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))}
                if decoded:
                    columns["decoded"] = pa.array([own.decode(np.frombuffer(x, "<i4").tolist()) for x in packed], pa.string())
                yield put(part, **columns)

    return docs.mapInArrow(run, with_fields(docs, **new))


def decode(spark: SparkSession, encoded: DataFrame, model_file: str, ids: str = "piece_ids") -> DataFrame:
    """Add ``decoded`` (string) to rows that hold ids; null decodes to the empty text, and an id
    outside the vocabulary raises."""
    ready(spark)
    pieces = read_pieces(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Codec(pieces)
        for batch in batches:
            texts = [own.decode(x or []) for x in batch.column(ids).to_pylist()]
            yield put(batch, decoded=pa.array(texts, pa.string()))

    return encoded.mapInArrow(run, with_fields(encoded, decoded=T.StringType()))
