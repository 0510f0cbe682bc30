"""Toxicity from a string kernel: a support vector machine that reads through altered insults.

Two words are alike if they share subsequences of three characters, each weighted down by the
gaps in it, so a word with inserted or missing characters stays close to the plain one. A
sentence is compared with landmark words, those that mark toxic documents most in the labelled
sample, by its closest word to each. The Nyström map turns these similarities into features of
the kernel, on which a linear support vector machine decides. A document scores as its worst
sentence.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.distinct_texts import distinct_texts
from encore.llm.support import put, ready, slices, strings, with_fields

#: Labelled documents, in expectation, from which a model learns, and landmark words.
SAMPLE, LANDMARKS = 10_000, 128
#: Weight of each character that a subsequence spans, and its length.
DECAY, LENGTH = 0.7, 3
#: Characters compared at once; longer words are read in overlapping parts of this length.
WIDTH = 24
#: Words less alike than this to every landmark say nothing.
NEAR = 0.35
#: Landmark words more alike than this say much the same.
CLOSE = 0.7
#: Words without any likeness that a Python worker remembers.
REMEMBERED = 500_000

#: Signs inside a word; it is read with and without them.
SIGNS = re.compile(r"[\W_]+")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")


def _codes(words: list[str], pad: int) -> np.ndarray:
    codes = np.array(words, f"<U{WIDTH}").view(np.uint32).reshape(len(words), WIDTH).copy()
    codes[codes == 0] = pad
    return codes


def subsequence_kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The gap-weighted count of shared subsequences for each row pair of padded codes."""
    count, wide, high = len(a), a.shape[1], b.shape[1]
    before = np.ones((wide + 1, high + 1, count), np.float32)
    total = np.zeros(count, np.float32)
    for size in range(1, LENGTH + 1):
        now = np.zeros_like(before)
        for i in range(size, wide + 1):
            run = np.zeros(count, np.float32)
            for j in range(size, high + 1):
                same = (a[:, i - 1] == b[:, j - 1]) * before[i - 1, j - 1]
                if size == LENGTH:
                    total += DECAY * DECAY * same
                else:
                    run = DECAY * run + DECAY * DECAY * same
                    now[i, j] = DECAY * now[i - 1, j] + run
        before = now
    return total


def _marks(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word a bit for each of its characters, and one for each two of them that stand
    side by side or around a third, up to coincidences."""
    def bits(values: np.ndarray, real: np.ndarray) -> np.ndarray:
        return np.bitwise_or.reduce(np.where(real, np.uint64(1) << (values % 63).astype(np.uint64), np.uint64(0)), axis=1)

    beside, around = codes[:, :-1] * 31 + codes[:, 1:] * 7, codes[:, :-2] * 31 + codes[:, 2:] * 7
    return bits(codes, codes > 1), bits(beside, codes[:, 1:] > 1) | bits(around, codes[:, 2:] > 1)


class Landmarks:
    """Compares words with the landmark words."""

    def __init__(self, words: list[str]):
        self.words, self.active, self.quiet = words, {}, set()
        self.codes = _codes(words, 1)
        self.sizes = (self.codes > 1).sum(axis=1)
        self.letters, self.pairs = _marks(self.codes)
        self.own = self._own(self.codes)

    @staticmethod
    def _own(codes: np.ndarray) -> np.ndarray:
        other = np.where(codes == 1, 0, codes)
        return np.maximum(subsequence_kernel(codes, other), 1e-6)

    def likeness(self, words: list[str], near: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(word, landmark, likeness from 0 to 1) where it is at least ``near``. Words without
        three quarters of a landmark's characters, or a third of its pairs, count as unlike it."""
        codes = _codes(words, 0)
        letters, pairs = _marks(codes)
        word, mark = np.nonzero((np.bitwise_count(letters[:, None] & self.letters) * 4 >= np.bitwise_count(self.letters) * 3)
                                & (np.bitwise_count(pairs[:, None] & self.pairs) * 3 >= np.bitwise_count(self.pairs)))
        found = []
        norms, long = np.zeros(len(words), np.float32), (codes > 0).sum(axis=1)
        needed = np.unique(word)
        needed = needed[np.argsort(long[needed], kind="stable")]  # short words need fewer steps
        for at in range(0, len(needed), 10_000):
            part = needed[at:at + 10_000]
            own = codes[part, :max(1, long[part].max())]
            norms[part] = self._own(np.where(own == 0, 1, own))
        order = np.argsort(self.sizes[mark], kind="stable")
        word, mark = word[order], mark[order]
        for at in range(0, len(word), 20_000):
            w, m = word[at:at + 20_000], mark[at:at + 20_000]
            wide, high = max(1, int(long[w].max())), int(self.sizes[m].max())
            alike = subsequence_kernel(codes[w, :wide], self.codes[m, :high]) / np.sqrt(norms[w] * self.own[m])
            keep = alike >= near
            found.append((w[keep], m[keep], alike[keep]))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (word, mark, np.zeros(0, np.float32))

    def learn(self, tokens: set[str]) -> None:
        """Remember which of these tokens are like a landmark, and how much."""
        if len(self.quiet) > REMEMBERED:
            self.quiet = set()
        new = [t for t in tokens - self.quiet if t not in self.active]
        owner, parts = [], []
        for i, token in enumerate(new):
            plain = token.strip(string.punctuation)
            for form in (plain,) if plain.isalnum() else (plain, SIGNS.sub("", plain)):
                for start in range(0, max(1, len(form) - WIDTH // 2), WIDTH // 2):
                    owner.append(i)
                    parts.append(form[start:start + WIDTH])
        for at in range(0, len(parts), 50_000):
            word, mark, alike = self.likeness(parts[at:at + 50_000], NEAR)
            for w, m, k in zip(word.tolist(), mark.tolist(), alike.tolist()):
                row = self.active.setdefault(new[owner[at + w]], {})
                row[m] = max(k, row.get(m, 0))
        self.quiet.update([t for t in new if t not in self.active])

    def sentences(self, texts: list[str]) -> list[np.ndarray]:
        """For each text the likeness of its sentences to each landmark; sentences without any are left out."""
        cut = [text.lower().split() for text in texts]
        if self.words:
            self.learn(set().union(*cut))
        active, out = self.active, []
        for text, tokens in zip(texts, cut):
            rows = []
            if active and not active.keys().isdisjoint(tokens):
                for sentence in SENTENCE_END.split(text.lower()):
                    if found := [active[t] for t in sentence.split() if t in active]:
                        row = np.zeros(len(self.words), np.float32)
                        for own in found:
                            for mark, alike in own.items():
                                row[mark] = max(row[mark], alike)
                        rows.append(row)
            out.append(np.array(rows, np.float32).reshape(len(rows), len(self.words)))
        return out


@dataclass
class Model:
    """Landmark words, a weight for the likeness to each, and what turns margins into probabilities."""

    words: list[str]
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def scores(self, landmarks: Landmarks, texts: list[str]) -> list[float]:
        margins = np.array([max([self.bias, *(rows @ self.weights + self.bias)]) for rows in landmarks.sentences(texts)])
        return (1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))).tolist()


def _landmark_words(sample: DataFrame, text: str, label: str) -> list[str]:
    """Words that mark toxic documents most, by how much and in how many distinct ones. Words
    close to a better one only get the places that others leave."""
    bad, good = (distinct_texts(sample.where(F.col(label) == k), text).withColumn(label, F.lit(k)) for k in (1, 0))
    sample = bad.union(good).persist()
    tokens = F.array_distinct(F.transform(F.split(F.lower(text), r"\s+"), lambda t: F.regexp_replace(t, r"^\p{Punct}+|\p{Punct}+$", "")))
    totals = sample.agg(F.count_if(F.col(label) == 1).alias("bad"), F.count_if(F.col(label) == 0).alias("good")).first()
    if not totals.bad or not totals.good:
        sample.unpersist()
        return []
    counted = sample.select(F.col(label).alias("label"), F.explode(tokens).alias("word")).groupBy("word") \
        .agg(F.count_if(F.expr("label = 1")).alias("bad"), F.count_if(F.expr("label = 0")).alias("good"))
    weight = F.log((F.col("bad") + 0.5) / totals.bad) - F.log((F.col("good") + 0.5) / totals.good)
    best = counted.where(f"length(word) BETWEEN {LENGTH} AND {WIDTH} AND bad > 3").where(weight * F.sqrt("bad") > 7) \
        .orderBy((weight * F.sqrt("bad")).desc(), "word")
    words = [row.word for row in best.collect()]
    sample.unpersist()
    return _apart(words)[:LANDMARKS]


def _apart(words: list[str]) -> list[str]:
    """Best words first: those unlike all before them, then the others; no more than fill the landmarks."""
    chosen, close = [], []
    for at in range(0, len(words), LANDMARKS):
        part = words[at:at + LANDMARKS]
        known = Landmarks(chosen + part)
        near = {}
        for word, mark, _ in zip(*known.likeness(part, CLOSE)):
            near.setdefault(int(word), set()).add(known.words[mark])
        taken = set(chosen)
        for i, word in enumerate(part):
            if taken.isdisjoint(near.get(i, ())):
                chosen.append(word)
                taken.add(word)
            else:
                close.append(word)
        if len(chosen) >= LANDMARKS:
            break
    return chosen + close


def _machine(features: np.ndarray, labels: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss over the used rows, both classes
    of equal weight. The last feature is 1 in every row."""
    side = np.where(labels > 0, 1, -1).astype(np.float32)
    share = np.where(labels > 0, 0.5 / max(1, (used & (labels > 0)).sum()), 0.5 / max(1, (used & (labels == 0)).sum()))
    weights, size = np.zeros(features.shape[1]), features.shape[1]
    for _ in range(50):  # Newton steps over the rows inside the margin
        inside = np.flatnonzero(used & (side * (features @ weights) < 1))
        square, towards = np.diag([1e-3] * (size - 1) + [1e-9]), np.zeros(size)
        for at in range(0, len(inside), 10_000):
            part = inside[at:at + 10_000]
            rows = features[part].astype(float)
            square += rows.T * share[part] @ rows
            towards += rows.T @ (share[part] * side[part])
        new = np.linalg.solve(square, towards)
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = weights + (new - weights) * 0.7
    return weights[:-1], float(weights[-1])


def train(spark: SparkSession, labelled: DataFrame, text: str = "text", label: str = "toxic") -> Model:
    """Learn from documents labelled 1 (toxic) or 0; other labels are left out.

    All sentences of a clean document are clean; of a toxic one, only its worst is known to be
    toxic, which the machine chooses anew in each of its rounds. The driver gets the likeness of
    the sample's sentences to the landmarks, a few numbers for each document. Without both labels
    in the sample, every text scores the share of toxic ones, or one half without any.
    """
    ready(spark)
    sample = labelled.select(text, F.col(label).cast("int").alias("label")).where("label IN (0, 1)").persist()
    words = _landmark_words(sample, text, "label")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmarks = Landmarks(words)
        for batch in batches:
            for part in slices(batch, text):
                rows = [r.astype(np.float16).tobytes() for r in landmarks.sentences(strings(part, text))]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), part.column("label")], ["likeness", "label"])

    rows = sample.mapInArrow(run, "likeness binary, label int").collect() if words else sample.select("label").collect()
    sample.unpersist()
    labels = np.array([r.label for r in rows])
    if not words:
        share = min(max(labels.mean() if len(labels) else 0.5, 0.01), 0.99)
        return Model([], np.zeros(0), 0.0, 0.0, float(np.log(share / (1 - share))))
    none = np.zeros((1, len(words)), np.float16)  # stands for the other sentences of a document
    sizes = np.array([len(r.likeness) // none.nbytes + 1 for r in rows])
    starts = np.cumsum(sizes) - sizes
    likeness = np.frombuffer(b"".join([x for r in rows for x in (none.tobytes(), r.likeness)]), np.float16).reshape(-1, len(words))
    toxic = np.repeat(labels, sizes)
    del rows
    landmarks = Landmarks(words)
    word, mark, alike = landmarks.likeness(words, 0.0)
    between = np.zeros((len(words), len(words)))
    between[word, mark] = alike
    values, vectors = np.linalg.eigh((between + between.T) / 2)
    real = values > 0.3  # the Nyström map, without directions in which the landmarks hardly differ
    spread = (vectors[:, real] / np.sqrt(values[real])).astype(np.float32)
    features = np.ones((len(likeness), real.sum() + 1), np.float32)
    for at in range(0, len(likeness), 10_000):
        features[at:at + 10_000, :-1] = likeness[at:at + 10_000].astype(np.float32) @ spread
    margins = likeness.sum(axis=1, dtype=np.float32)
    for _ in range(4):
        worst = margins == np.repeat(np.maximum.reduceat(margins, starts), sizes)
        inner, bias = _machine(features, toxic, (toxic == 0) | worst)
        margins = features[:, :-1] @ inner.astype(np.float32) + bias
    margins = np.maximum.reduceat(margins, starts)
    slope, offset = 2.0, 0.0
    for _ in range(50):  # a logistic fit of labels to margins
        odds = 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
        step = np.c_[margins, np.ones(len(margins))]
        curve = step.T * (odds * (1 - odds) + 1e-6) @ step + np.eye(2) * 1e-2
        slope, offset = np.array([slope, offset]) - np.linalg.solve(curve, step.T @ (odds - labels) + 1e-2 * np.array([slope, offset]))
    return Model(words, spread @ inner, bias, float(max(slope, 1e-3)), float(offset))


def score(spark: SparkSession, docs: DataFrame, model: Model, text: str = "text", out: str = "toxicity") -> DataFrame:
    """Add ``out`` to every row: the probability, 0 to 1, that a text is toxic.

    Only the text counts. A null or empty text scores as one without any word like a landmark.
    """
    ready(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmarks = Landmarks(model.words)
        for batch in batches:
            for part in slices(batch, text):
                yield put(part, **{out: pa.array(model.scores(landmarks, strings(part, text)), pa.float64())})

    return docs.mapInArrow(run, with_fields(docs, **{out: T.DoubleType()}))
