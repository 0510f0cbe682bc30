"""Secrets in texts: fixed rules, and a comparison of two character Markov models.

The rules find assignments to names like ``password``, access key ids and long hexadecimal
runs. Beyond them, every long token with letters and digits is scored under two Markov models
of its characters: one of random strings, one of ordinary identifiers, both trained from
labelled samples. A token is a secret if the log-likelihood ratio, less a prior, favours the
random strings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.support import put, ready, slices, strings, with_fields

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
#: The kinds of spans in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

#: Tokens that the models judge: this many characters or more, with a letter and a digit.
LEAST = 16
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % LEAST)
MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])", re.S)
#: Log odds that a token must overcome: secrets are rare among tokens.
PRIOR = 7.0

#: The characters that the models tell apart; everything else counts as the last one.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-."
_CODES = np.full(256, len(ALPHABET), np.uint8)
_CODES[list(ALPHABET.encode())] = np.arange(len(ALPHABET))

# Bytes that a cheap search needs: 'h' for hexadecimal digits, and 't' for all token characters.
_HEX = bytes(104 if chr(b) in "0123456789abcdef" else 32 for b in range(256))
_TOKEN = bytes(116 if b < 128 and (chr(b).isalnum() or chr(b) in "+/_=-") else 32 for b in range(256))
_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")


def rule_spans(text: str, raw: bytes) -> list[tuple[int, int, int]]:
    """(start, end, kind) of what the fixed rules find; ``raw`` is the text in UTF-8."""
    found, low = [], raw.lower()
    if any(name in low for name in _NAMES):
        found += [(*m.span(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if b"AKIA" in raw:
        found += [(*m.span(), 1) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    if b"h" * 16 in raw.translate(_HEX):
        found += [(*m.span(), 2) for m in HEX.finditer(text)]
    return found


def tokens(text: str, raw: bytes) -> list[tuple[int, int]]:
    """Spans of the tokens that the models judge."""
    if b"t" * LEAST not in raw.translate(_TOKEN):
        return []
    return [m.span() for m in TOKEN.finditer(text) if MIXED.match(m[0])]


def train(samples: DataFrame, value: str = "value", secret: str = "secret") -> np.ndarray:
    """Log-likelihood ratios of character pairs, from samples labelled as secret or ordinary.

    Spark counts the pairs, so any number of samples will do; the driver gets one row for each
    pair of characters and label at most. Each row of pairs is smoothed with the side's own
    share of characters, and that with a uniform one, which is all of a side without samples.
    """
    chars = F.split(F.regexp_replace(F.col(value), r"[^A-Za-z0-9+/_=.\-]", "~"), "")
    pairs = F.expr(f"transform(sequence(1, greatest(length(`{value}`) - 1, 1)), i -> substring(`{value}`, i, 2))")
    counts = samples.where(F.col(value).isNotNull() & F.col(secret).isNotNull()) \
        .withColumn(value, F.array_join(chars, "")).select(F.col(secret).cast("int").alias("label"), F.explode(pairs).alias("pair")) \
        .where("length(pair) = 2").groupBy("label", "pair").count().collect()
    size = len(ALPHABET) + 1
    seen = np.zeros((2, size, size))
    for row in counts:
        a, b = _CODES[list(row.pair.encode())]
        seen[int(row.label > 0), a, b] += row["count"]
    single = seen.sum(axis=1, keepdims=True) + 1
    single /= single.sum(axis=2, keepdims=True)
    logs = np.log((seen + 5 * single) / (seen.sum(axis=2, keepdims=True) + 5))
    return logs[1] - logs[0]


def ratio(token: str, ratios: np.ndarray) -> float:
    """The log-likelihood ratio of a token: above 0, it looks more like a random string."""
    codes = _CODES[np.frombuffer(token.encode("ascii", "replace"), np.uint8)]
    return float(ratios[codes[:-1], codes[1:]].sum())


def labelled_tokens(spark: SparkSession, docs: DataFrame, text: str = "text") -> DataFrame:
    """Samples ``(value, secret)`` from texts: what the fixed rules find, and words of eight or
    more characters outside of it."""
    ready(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                values, labels = [], []
                for own in strings(part, text):
                    spans = sorted(rule_spans(own, own.encode()))
                    secret = [ASSIGN.fullmatch(own, a, b)[2] if kind == 0 else own[a:b] for a, b, kind in spans]
                    at, rest = 0, []
                    for a, b, _ in spans:
                        rest.append(own[at:a])
                        at = max(at, b)
                    plain = re.findall(r"[A-Za-z0-9_-]{8,}", "\n".join([*rest, own[at:]]))
                    plain = [p for p in plain if not p.isdigit()]
                    values += secret + plain
                    labels += [True] * len(secret) + [False] * len(plain)
                yield pa.RecordBatch.from_arrays([pa.array(values, pa.string()), pa.array(labels, pa.bool_())], ["value", "secret"])

    return docs.select(text).mapInArrow(run, "value string, secret boolean")


def scan(spark: SparkSession, docs: DataFrame, ratios: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``secrets`` to every row: an array of (start, end, kind), in code points, end exclusive,
    by start and then in the order of ``KINDS``. ``random`` are tokens that only the models find.

    A null or empty text has none. A column of that name is replaced.
    """
    ready(spark)
    kind = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                                     T.StructField("kind", T.StringType())]))
    arrow = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                rows = []
                for own in strings(part, text):
                    raw = own.encode()
                    found = rule_spans(own, raw)
                    ruled = list(found)
                    found += [(a, b, 3) for a, b in tokens(own, raw)
                              if not any(a < d and c < b for c, d, _ in ruled) and ratio(own[a:b], ratios) > PRIOR]
                    rows.append([{"start": a, "end": b, "kind": KINDS[k]} for a, b, k in sorted(found, key=lambda x: (x[0], x[2]))])
                yield put(part, secrets=pa.array(rows, arrow))

    return docs.mapInArrow(run, with_fields(docs, secrets=kind))


def redact(scanned: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Rows of :func:`scan` with every secret in their text replaced by ``mark``.

    Overlapping spans are replaced once; a text without secrets stays as it is.
    """
    step = F.aggregate(
        "secrets", F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda done, s: F.when(s["end"] <= done["at"], done).otherwise(F.struct(
            F.when(s["start"] >= done["at"], F.concat(done["out"], F.substring(F.col(text), done["at"] + 1, s["start"] - done["at"]), F.lit(mark)))
            .otherwise(done["out"]).alias("out"), s["end"].alias("at"))),
        lambda done: F.concat(done["out"], F.substring(F.col(text), done["at"] + 1, F.length(text))))
    return scanned.withColumn(text, F.when(F.size("secrets") > 0, step).otherwise(F.col(text)))
