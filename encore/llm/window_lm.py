"""Language-model scores by masked pseudo-likelihood.

Every word of a document is predicted from the two words before and the two after it. Words
belong to classes: frequent ones to their own, others to one by their ending. A small network
predicts the class from the window, and the word's share of its class, counted over the whole
corpus, completes its probability. The sum of the log-probabilities scores the document.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.support import put, ready, slices, strings, with_fields
from encore.session import ensure_checkpoint_dir

#: Classes for single words and for endings; class 0 stands outside of a document.
OWN, ENDINGS = 63, 64
CLASSES = 1 + OWN + ENDINGS
#: Words on either side, and units of the network.
REACH, UNITS = 2, 24
#: Windows in one step of learning.
STEP = 256
#: Words below this share of the corpus are looked up in the table of all counts; tasks know the others.
RARE = 1e-6
#: Log-probability of each character of a word that the corpus doesn't have, and is spelled out.
LETTER = float(np.log(1 / 30))


def count_words(spark: SparkSession, docs: DataFrame, text: str = "text") -> DataFrame:
    """``(word, ending, n)`` over all documents; tasks count before they shuffle."""
    ready(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                seen: Counter = Counter()
                for own in strings(part, text):
                    seen.update(own.lower().split())
                yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array([Reader.ending(w) for w in seen], pa.int32()),
                                                  pa.array(list(seen.values()), pa.int64())], ["word", "ending", "n"])

    return docs.select(text).mapInArrow(run, "word string, ending int, n long").groupBy("word", "ending").agg(F.sum("n").alias("n"))


@dataclass
class Network:
    """A weight for each class at each place of the window and unit, and from units to classes."""

    inside: np.ndarray  # place, class, unit
    outside: np.ndarray  # unit and a constant, class

    @staticmethod
    def fresh() -> Network:
        draw = np.random.default_rng(0)
        return Network(draw.normal(0, 0.1, (2 * REACH, CLASSES, UNITS)).astype(np.float32), np.zeros((UNITS + 1, CLASSES), np.float32))

    def units(self, around: np.ndarray) -> np.ndarray:
        total = self.inside[0].take(around[:, 0], axis=0)
        for place in range(1, 2 * REACH):
            total += self.inside[place].take(around[:, place], axis=0)
        units = np.ones((len(around), UNITS + 1), np.float32)
        np.tanh(total, out=units[:, :-1])
        return units

    def log_odds(self, around: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """The log-probability of each class given the classes around it."""
        out, room = np.empty(len(classes), np.float32), np.empty((STEP, CLASSES), np.float32)
        for at in range(0, len(classes), STEP):
            near, own = around[at:at + STEP], classes[at:at + STEP]
            scores = np.matmul(self.units(near), self.outside, out=room[:len(own)])
            scores -= scores.max(axis=1, keepdims=True)
            chosen = scores[np.arange(len(own)), own]
            out[at:at + STEP] = chosen - np.log(np.exp(scores, out=scores).sum(axis=1))
        return out

    def learn(self, around: np.ndarray, classes: np.ndarray, rate: float = 1.0) -> None:
        """One pass of gradient steps over these windows.

        Larger arrays are made once: returning their memory after each step takes longer than the steps.
        """
        weights, unit, places = self.inside.reshape(-1), np.arange(UNITS), np.arange(2 * REACH) * CLASSES
        room, flat = np.empty((STEP, CLASSES), np.float32), np.empty((STEP, 2 * REACH, UNITS), np.int64)
        spread = np.empty(flat.shape, np.float32)
        for at in range(0, len(classes), STEP):
            near, own = around[at:at + STEP], classes[at:at + STEP]
            n, units = len(own), self.units(near)
            error = np.matmul(units, self.outside, out=room[:n])
            error -= error.max(axis=1, keepdims=True)
            np.exp(error, out=error)
            error *= (rate / n / error.sum(axis=1))[:, None]
            error[np.arange(n), own] -= rate / n
            back = (error @ self.outside[:-1].T) * (1 - units[:, :-1] ** 2)
            self.outside -= units.T @ error
            np.add(((near + places) * UNITS)[:, :, None], unit, out=flat[:n])
            spread[:n] = back[:, None]
            np.subtract.at(weights, flat[:n].reshape(-1), spread[:n].reshape(-1))


class Reader:
    """Turns texts into the classes of their words and the share of each word in its class.

    ``counts`` has the frequent words, ``endings`` the words of each ending over the whole corpus,
    and ``counted`` is the table of all words, for those that aren't in ``counts``.
    """

    def __init__(self, counts: dict[str, int], endings: dict[int, int], counted: DataFrame):
        self.counted = counted
        common = sorted(counts, key=lambda w: (-counts[w], w))
        self.places = {w: i for i, w in enumerate(common)}
        self.classes = np.array([1 + i if i < OWN else self.ending(w) for i, w in enumerate(common)], np.uint8)
        sums = np.ones(CLASSES)  # one more for words that the corpus doesn't have
        for ending, n in endings.items():
            sums[ending] += n
        for word in common[:OWN]:
            sums[self.classes[self.places[word]]] += counts[word]
            sums[self.ending(word)] -= counts[word]
        self.shares = np.log(np.array([counts[w] for w in common], float) / sums[self.classes])
        self.once = -np.log(sums)

    def __getstate__(self) -> dict:
        return vars(self) | {"counted": None}  # tasks can't hold a table

    @staticmethod
    @lru_cache(100_000)
    def ending(word: str) -> int:
        return 1 + OWN + zlib.crc32(word.strip(".,;:!?\"'")[-2:].encode()) % ENDINGS

    def read(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[str]]:
        """Where each text starts and ends among all words, the classes of these, the sum of log
        shares for each text, where each starts and ends among rare words, and the rare words.

        A word that isn't frequent has the share of one that occurs once.
        """
        words, sizes = [], []
        for text in texts:
            own = text.lower().split()
            words += own
            sizes.append(len(own))
        found = np.fromiter(map(self.places.get, words, repeat(-1)), np.int32, len(words))
        known, rare = found >= 0, np.flatnonzero(found < 0)
        classes, shares = np.empty(len(words), np.uint8), np.empty(len(words))
        classes[known], shares[known] = self.classes[found[known]], self.shares[found[known]]
        others = [words[i] for i in rare]
        classes[rare] = np.fromiter(map(self.ending, others), np.uint8, len(others))
        shares[rare] = self.once[classes[rare]]
        stops = np.r_[0, np.cumsum(sizes, dtype=np.int64)]
        sums = np.r_[0, np.cumsum(shares)][stops]
        return stops, classes, np.diff(sums), np.searchsorted(rare, stops), others


def read_counts(spark: SparkSession, docs: DataFrame, text: str = "text") -> Reader:
    """Count the words of all documents. The driver gets the frequent ones, at most one in ``RARE``."""
    ensure_checkpoint_dir(spark)
    counted = count_words(spark, docs, text).checkpoint(eager=True)
    endings = {r.ending: r.n for r in counted.groupBy("ending").agg(F.sum("n").alias("n")).collect()}
    frequent = counted.where(F.col("n") >= max(1.0, RARE * sum(endings.values())))
    return Reader({r.word: r.n for r in frequent.collect()}, endings, counted)


def encode(spark: SparkSession, docs: DataFrame, reader: Reader, text: str = "text") -> DataFrame:
    """Add ``coded``, what the network and :func:`score` need of a text: a hash of the row, the class of
    each word as a byte, the sum of log shares, and the words that aren't frequent.

    A null or empty text has no words. A column of this name is replaced.
    """
    ready(spark)
    hashed = [F.col(f"`{f.name}`") for f in docs.schema if "map<" not in f.dataType.simpleString()]
    keyed = docs.withColumn("coded", F.xxhash64(*hashed))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, 1_000_000):
                stops, classes, shares, rare_stops, rare = reader.read(strings(part, text))
                packed = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(stops.astype(np.int32)), pa.py_buffer(classes)])
                words = pa.ListArray.from_arrays(pa.array(rare_stops, pa.int32()), pa.array(rare, pa.string()))
                yield put(part, coded=pa.StructArray.from_arrays([part.column("coded"), packed, pa.array(shares), words], ["key", "classes", "shares", "rare"]))

    return keyed.mapInArrow(run, with_fields(docs, coded=T.StructType.fromDDL("key long, classes binary, shares double, rare array<string>")))


def windows(coded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The classes of all words, and those around each. No window reaches into the next text."""
    row = np.frombuffer(bytes(REACH) + b"".join(own + bytes(REACH) for own in coded), np.uint8)
    at = np.flatnonzero(row)
    return row[at], np.stack([row[at + d] for d in range(-REACH, REACH + 1) if d], axis=1)


def train(spark: SparkSession, coded: DataFrame, rounds: Sequence[int] = (8, 1)) -> Network:
    """Learn from rows of :func:`encode`: tasks train copies on their own rows, and Spark averages
    them by the words that each has seen. The driver gets one network a round.

    Each round takes one text in so many, chosen by a hash. A first round over few texts gives all
    tasks the same start, so that their copies still fit together after the round over all texts.
    """
    ready(spark)
    network = Network.fresh()
    for one_in in rounds:
        def run(batches: Iterator[pa.RecordBatch], start=network) -> Iterator[pa.RecordBatch]:
            # Unlike copy(), astype gives shipped arrays numpy's own type object, which subtract.at needs to be fast.
            own, seen = Network(start.inside.astype(np.float32), start.outside.astype(np.float32)), 0
            for batch in batches:
                for part in slices(batch, "classes", 1_000_000):
                    classes, around = windows(part.column("classes").to_pylist())
                    own.learn(around, classes)
                    seen += len(classes)
            if seen:
                weights = np.r_[own.inside.ravel(), own.outside.ravel()].astype(float) * seen
                yield pa.RecordBatch.from_pydict({"place": range(len(weights)), "weight": weights, "seen": [seen] * len(weights)})

        chosen = coded.select("coded.classes").where(F.pmod(F.xxhash64("classes"), F.lit(one_in)) == 0)
        means = chosen.mapInArrow(run, "place long, weight double, seen long").groupBy("place") \
            .agg((F.sum("weight") / F.sum("seen")).alias("weight")).toPandas().sort_values("place")
        if len(means):
            weights = means["weight"].to_numpy(np.float32)
            network = Network(weights[:network.inside.size].reshape(network.inside.shape), weights[network.inside.size:].reshape(network.outside.shape))
    return network


def score(spark: SparkSession, coded: DataFrame, reader: Reader, network: Network) -> DataFrame:
    """``n_tokens`` and ``log_likelihood``, the summed log-probability of a document's words, in
    place of ``coded`` in rows of :func:`encode`.

    A null or empty text has no words and log-likelihood 0. Columns of these names are replaced.
    """
    ready(spark)
    others = [c for c in coded.columns if c.lower() not in ("coded", "n_tokens", "log_likelihood")]
    # The rest of a row stays in one column, where no name can clash.
    keyed = coded.select(F.struct(F.lit(0), *(F.col(f"`{c}`") for c in others)).alias("row"), "coded.key",
                         "coded.classes", "coded.shares", F.size("coded.rare").alias("n_rare"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "classes", 1_000_000):
                texts = part.column("classes").to_pylist()
                sums = np.r_[0, np.cumsum(network.log_odds(*windows(texts)[::-1]), dtype=np.float64)]
                stops = np.r_[0, np.cumsum([len(own) for own in texts], dtype=np.int64)]
                yield put(part.drop_columns(["classes"]), n_tokens=pa.array(np.diff(stops)), odds=pa.array(np.diff(sums[stops])))

    scored = keyed.mapInArrow(run, with_fields(keyed.drop("classes"), n_tokens=T.LongType(), odds=T.DoubleType()))
    # What counts add to the shares of rare words. As a mean, it is the same for equal rows.
    rare = coded.select("coded.key", F.explode("coded.rare").alias("word")) \
        .join(reader.counted.select("word", "n"), "word", "left") \
        .groupBy("key").agg(F.avg(F.coalesce(F.log("n"), F.length("word") * F.lit(LETTER))).alias("more"))
    whole = F.col("odds") + F.col("shares") + F.when(F.col("n_rare") > 0, F.col("n_rare") * F.col("more")).otherwise(0.0)
    return scored.join(rare, "key", "left").select(*(F.col("row")[c].alias(c) for c in others), "n_tokens", whole.alias("log_likelihood"))
