"""Benchmark decontamination with a suffix automaton of the test items.

The automaton holds every run of words of every item. Documents stream through it word by
word: it keeps the longest run that ends at the current word and occurs in an item. Wherever
that run is as long as a window, or holds a whole shorter item, its words are hit. Documents
with too large a share of hit words are contaminated.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.support import put, ready, slices, strings, with_fields

#: Item words in one automaton (about 200 MB); more items take further passes over the documents.
BLOCK_WORDS = 200_000

#: Words are runs of digits, letters and everything outside ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str) -> list[bytes]:
    """The words of a text, A-Z in lower case."""
    return text.encode().translate(_PLAIN).split()


class Automaton:
    """Generalised suffix automaton over items, each an id and its words."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.following: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.owners: dict[int, set[str]] = {}  # by state: the items that hold its window
        ends = []
        for item, words in items:
            state, passed = 0, []
            for word in words:
                state = self._extend(state, word)
                passed.append(state)
            if passed:
                ends.append((item, passed))
        whole: dict[int, list[tuple[int, str]]] = {}
        for item, passed in ends:
            for state in passed[window - 1:]:
                self.owners.setdefault(self._holds(state, window), set()).add(item)
            if len(passed) < window:
                whole.setdefault(self._holds(passed[-1], len(passed)), []).append((len(passed), item))
        self.short: dict[int, list[tuple[int, str]]] = {}  # by state: whole short items at its end
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            if own := self.short.get(self.link[state], []) + whole.get(state, []):
                self.short[state] = own

    def _add(self, length: int, following: dict[bytes, int], link: int) -> int:
        self.length.append(length)
        self.following.append(following)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for the words of ``state`` and ``word``, parted from longer runs in ``target``."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, dict(self.following[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.following[state].get(word) == target:
            self.following[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.following[last]:
            return self._split(last, word, self.following[last][word])
        new, state = self._add(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.following[state]:
            self.following[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.following[state][word])
        return new

    def _holds(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a run that ends in ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def hits(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Spans of hit words (first, end), in order and apart, and the items they come from."""
        following, link, length, short, window = self.following, self.link, self.length, self.short, self.window
        spans, items, state, run = [], set(), 0, 0
        for at, word in enumerate(words):
            step = following[state].get(word)
            while step is None and state:
                state = link[state]
                run = length[state]
                step = following[state].get(word)
            if step is None:
                continue
            state, run = step, run + 1
            first = at + 1
            if run >= window:
                first -= window
                items |= self.owners[self._holds(state, window)]
            if state in short:
                for size, item in short[state]:
                    if size <= run:
                        first = min(first, at + 1 - size)
                        items.add(item)
            if first <= at:
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append([first, at + 1])
        return spans, items


def _blocks(items: DataFrame, id_column: str, text: str, window: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Items in blocks of ``BLOCK_WORDS`` words; a longer item goes on in the next with overlap."""
    block, size = [], 0
    for row in items.select(F.col(id_column).cast("string"), text).where(F.col(text).isNotNull()).toLocalIterator():
        words = words_of(row[1])
        while words:
            part = words[:max(window, BLOCK_WORDS - size)]
            block.append((row[0] or "", part))
            size += len(part)
            words = words[len(part) - window + 1:] if len(part) < len(words) else []
            if size >= BLOCK_WORDS:
                yield block
                block, size = [], 0
    yield block


def overlaps(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = 13, text: str = "text",
             item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add to every row of ``docs``: ``n_words``, ``n_hit``, ``hit_spans`` (first word and end,
    one after the other) and ``hit_items`` (item ids as strings).

    A hit word lies in a run of ``window`` item words that the document repeats, or in a whole
    item of fewer words. Items without words never occur; a null or empty text has no words; an
    item without an id is listed as the empty string. Columns of these names are replaced.
    """
    ready(spark)
    fields = {"n_words": T.LongType(), "n_hit": T.LongType(), "hit_spans": T.ArrayType(T.IntegerType()),
              "hit_items": T.ArrayType(T.StringType())}
    out = docs
    for turn, block in enumerate(_blocks(items, item_id, item_text, window)):
        def run(batches: Iterator[pa.RecordBatch], block=block, more=turn > 0) -> Iterator[pa.RecordBatch]:
            automaton = Automaton(block, window)
            for batch in batches:
                for part in slices(batch, text):
                    counts, hit, all_spans, found = [], [], [], []
                    before = zip(part.column("hit_spans").to_pylist(), part.column("hit_items").to_pylist()) if more else None
                    for own in strings(part, text):
                        words = words_of(own)
                        spans, names = automaton.hits(words)
                        if more:
                            flat, earlier = next(before)
                            spans = _merged(spans + [list(x) for x in zip(flat[::2], flat[1::2])])
                            names |= set(earlier)
                        counts.append(len(words))
                        hit.append(sum(b - a for a, b in spans))
                        all_spans.append([x for span in spans for x in span])
                        found.append(sorted(names))
                    yield put(part, n_words=pa.array(counts, pa.int64()), n_hit=pa.array(hit, pa.int64()),
                              hit_spans=pa.array(all_spans, pa.list_(pa.int32())), hit_items=pa.array(found, pa.list_(pa.string())))

        out = out.mapInArrow(run, with_fields(out, **fields))
    return out


def _merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([first, end])
    return out


def contaminated(share: float = 0.05):
    """Whether hit words make up this share of a document's words or more."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= share * F.col("n_words"))


def cut_passages(spark: SparkSession, found: DataFrame, text: str = "text", least: int = 13) -> DataFrame:
    """Rows of :func:`overlaps` with hit spans of ``least`` words or more cut out of their text."""
    ready(spark)

    def clean(own: str | None, flat: list[int]) -> str | None:
        spans = [(a, b) for a, b in zip(flat[::2], flat[1::2]) if b - a >= least]
        if not spans:
            return own
        places, kept, at = [m.span() for m in WORD.finditer(own)], [], 0
        for first, end in spans:
            kept.append(own[at:places[first][0]])
            at = places[end - 1][1]
        return "".join([*kept, own[at:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = map(clean, batch.column(text).to_pylist(), batch.column("hit_spans").to_pylist())
            yield batch.set_column(batch.schema.get_field_index(text), text, pa.array(texts, pa.string()))

    return found.mapInArrow(run, found.schema)
