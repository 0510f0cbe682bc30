"""Stretches of words that repeat with a period, such as menus, tables and stuck generators.

Every stretch of 1, 2, 4, 8 and so on words gets a name, put together from the names of its halves:
a dictionary of basic factors. In a run of period p, a stretch of between p and 2p words occurs
again exactly p words later, and so do its right neighbours: their next occurrences form an
arithmetic progression that proposes the period and reaches from one end of the run to the other.
Each period belongs to one length of stretches, so no run is found twice. Stretches that don't
occur again are left out from then on, which is most of them after a few words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from encore.llm.support import put, ready, slices, strings, with_fields

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def _names(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal numbers for equal keys, and which keys occur more than once."""
    _, names, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return names, counts[names] > 1


def find_runs(words: np.ndarray, text: np.ndarray, shortest: int = 24, repeats: int = 3) -> np.ndarray:
    """Runs of several texts: rows of (text, place of the first word, length, period), in order.

    ``words`` are numbers of words, texts one after the other, and ``text`` the number of each one's
    text. A run has a smallest period q, at least ``shortest`` words and ``repeats`` (3 or more)
    times q, and no neighbouring word extends it.
    """
    if repeats < 3:
        raise ValueError("shorter runs than three periods aren't found")
    first = 1 << (2 * max(shortest, 3) // 3).bit_length() - 1  # fits in the shortest run of any period up to it
    count, size, found = len(words), 1, []
    names, again = _names(text * (words.max(initial=0) + 1) + words)
    place = np.flatnonzero(again)
    names = names[place]
    while len(place):
        if size >= first:
            order = np.argsort(names, kind="stable")
            next_place = np.full(len(place), -1)
            same = names[order[1:]] == names[order[:-1]]
            next_place[order[:-1][same]] = place[order[1:][same]]
            period = next_place - place
            usable = (period > (size // 2 if size > first else 0)) & (period <= size)
            at, period = place[usable], period[usable]
            opens = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(period, prepend=0) != 0))
            closes = np.append(opens[1:], len(at))[:len(opens)] - 1
            length = at[closes] - at[opens] + size + period[opens]
            long = length >= np.maximum(shortest, repeats * period[opens])
            found.append(np.stack([text[at[opens]], at[opens], length, period[opens]], 1)[long])
        whole = np.full(count, -1)
        whole[place] = names
        place = place[place + size < count]
        right = whole[place + size]
        place = place[(right >= 0) & (text[place] == text[np.minimum(place + size, count - 1)])]
        names, again = _names(whole[place] * count + whole[place + size])
        place, names, size = place[again], names[again], 2 * size
    runs = np.concatenate([np.zeros((0, 4), np.int64), *found])
    return runs[np.lexsort((runs[:, 3], runs[:, 1]))]


def collapse(spark: SparkSession, docs: DataFrame, text: str = "text", shortest: int = 24, repeats: int = 3) -> DataFrame:
    """Add the runs of every text and the text without their repetitions.

    ``n_words`` counts words between ASCII white space; ``runs`` holds (start, length, period) in
    words, by start and then period; ``collapsed`` joins the words by single spaces, but for those
    that some run contains after its first period. Null reads as the empty text, which has no words.
    Columns of these names that ``docs`` has already are replaced.
    """
    ready(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, 4_000_000):
                yield put(part, **_collapsed([t.encode().split() for t in strings(part, text)], shortest, repeats))

    return docs.mapInArrow(run, with_fields(docs, n_words=T.LongType(), runs=RUNS, collapsed=T.StringType()))


def _collapsed(texts: list[list[bytes]], shortest: int, repeats: int) -> dict[str, pa.Array]:
    sizes = np.array([len(words) for words in texts], np.int64)
    starts = np.cumsum(sizes) - sizes
    number: dict[bytes, int] = {}
    words = np.array([number.setdefault(w, len(number)) for own in texts for w in own], np.int64)
    runs = find_runs(words, np.repeat(np.arange(len(texts)), sizes), shortest, repeats)
    dropped = np.zeros(len(words) + 1, np.int64)
    np.add.at(dropped, runs[:, 1] + runs[:, 3], 1)
    np.add.at(dropped, runs[:, 1] + runs[:, 2], -1)
    dropped = np.cumsum(dropped) > 0
    for i in np.unique(runs[:, 0]).tolist():
        texts[i] = [w for w, gone in zip(texts[i], dropped[starts[i]:].tolist()) if not gone]
    ends = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
    fields = [pa.array(x, pa.int64()) for x in (runs[:, 1] - starts[runs[:, 0]], runs[:, 2], runs[:, 3])]
    return {"n_words": pa.array(sizes, pa.int64()),
            "runs": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
            "collapsed": pa.array([b" ".join(words).decode() for words in texts], pa.string())}
