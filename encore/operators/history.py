"""Change-data-capture over keyed change logs: type 2 history and type 1 current state.

Rules shared by both:

* a row with a NULL key or NULL sequence cannot be placed and goes to ``rejects``;
* among rows with equal key and sequence the greatest payload wins, comparing payload
  columns in order with NULL lowest, so the outcome never depends on arrival order.

Type 2 (``versions``): per key, rows ordered by sequence; a row whose payload equals the
previous row's (NULL equal to NULL) opens no version; every other row opens one that is
valid from its sequence until the next version's (NULL for the open version). A late,
older change therefore splits an existing version when the history is recomputed from
the log.

Everything is one window specification partitioned by the key, so the whole type 2
computation costs a single shuffle and a single sort; a key's history is never collected
into one value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NULL_KEY = "null_key"
NULL_SEQUENCE = "null_sequence"


def _list(x) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def _key_null(keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = F.col(k).isNull()
        cond = c if cond is None else (cond | c)
    return cond


def placeable(df: DataFrame, keys, sequence: str) -> DataFrame:
    """Rows that have every key column and the sequence."""
    keys = _list(keys)
    return df.filter(~_key_null(keys) & F.col(sequence).isNotNull())


def rejects(df: DataFrame, keys, sequence: str) -> DataFrame:
    """Rows that cannot enter history, whole, with a ``reason`` column."""
    keys = _list(keys)
    reason = (
        F.when(_key_null(keys), F.lit(NULL_KEY))
        .when(F.col(sequence).isNull(), F.lit(NULL_SEQUENCE))
    )
    return df.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def payload_columns(df: DataFrame, keys, sequence: str, exclude: Sequence[str] = ()) -> list[str]:
    skip = set(_list(keys)) | {sequence} | set(exclude)
    return [c for c in df.columns if c not in skip]


def versions(
    df: DataFrame,
    keys,
    sequence: str,
    exclude: Sequence[str] = (),
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Type 2 history of a change log.

    Output columns: keys, payload (every other column except ``exclude`` and the
    sequence, in input order), ``valid_from`` and ``valid_to`` typed like the sequence.
    Columns in ``exclude`` never reach the output and never decide a version.
    """
    keys = _list(keys)
    payload = payload_columns(df, keys, sequence, exclude)
    rows = placeable(df, keys, sequence).select(*keys, *payload, sequence)

    order = [F.col(sequence).asc()] + [F.col(p).desc_nulls_last() for p in payload]
    w = Window.partitionBy(*keys).orderBy(*order)
    state = F.struct(*[F.col(p) for p in payload]) if payload else F.lit(True)

    # 1. one row per (key, sequence): the first in window order holds the greatest payload
    winners = rows.withColumn("_prev_seq", F.lag(sequence).over(w)).filter(
        F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col(sequence))
    )
    # 2. drop rows that repeat the payload of the previous change
    opened = winners.withColumn("_prev_state", F.lag(state).over(w)).filter(
        F.col("_prev_state").isNull() | ~state.eqNullSafe(F.col("_prev_state"))
    )
    # 3. close each version at the next one's start
    return opened.select(
        *keys,
        *payload,
        F.col(sequence).alias(valid_from),
        F.lead(sequence).over(w).alias(valid_to),
    )


SUPERSEDED, UNCHANGED, VERSION = "superseded", "unchanged", "version"


def fates(df: DataFrame, keys, sequence: str, exclude: Sequence[str] = ()) -> DataFrame:
    """What :func:`versions` does with each placeable row of a change log, in a column ``fate``.

    ``superseded`` rows lose to another row of the same key and sequence, ``unchanged`` ones repeat
    the payload before them, and each ``version`` row opens a version. Costs one shuffle and one sort.
    """
    keys = _list(keys)
    payload = payload_columns(df, keys, sequence, exclude)
    w = Window.partitionBy(*keys).orderBy(F.col(sequence).asc(), *(F.col(p).desc_nulls_last() for p in payload))
    state = F.struct(*payload)
    rows = placeable(df, keys, sequence).withColumn("_loses", F.coalesce(F.lag(sequence).over(w) == F.col(sequence), F.lit(False)))
    before = F.last(F.when(~F.col("_loses"), state), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    fate = F.when(F.col("_loses"), SUPERSEDED).when(before.isNotNull() & state.eqNullSafe(before), UNCHANGED).otherwise(VERSION)
    return rows.withColumn("fate", fate).drop("_loses")


def open_versions(history: DataFrame, valid_to: str = "valid_to") -> DataFrame:
    """The current version of every key (the one with no end)."""
    return history.filter(F.col(valid_to).isNull())


def valid_at(history: DataFrame, instant: Column, valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """The version of every key valid at ``instant`` (at most one per key)."""
    return history.filter(
        (F.col(valid_from) <= instant) & (F.col(valid_to).isNull() | (instant < F.col(valid_to)))
    )


def latest(df: DataFrame, keys, sequence: str) -> DataFrame:
    """Type 1 current state: per key the row with the greatest sequence.

    Ties on the sequence go to the greatest row by the remaining columns in order, NULL
    lowest. Written as a ``max`` over a struct so the reduction combines map-side before
    the shuffle, however many copies of a key arrive.
    """
    keys = _list(keys)
    others = [c for c in df.columns if c not in keys and c != sequence]
    rows = placeable(df, keys, sequence)
    best = rows.groupBy(*keys).agg(
        F.max(F.struct(F.col(sequence).alias("_seq"), *[F.col(c) for c in others])).alias("_best")
    )
    return best.select(
        *[F.col(c) for c in keys],
        *[F.col(f"_best.{c}").alias(c) for c in df.columns if c not in keys and c != sequence],
        F.col("_best._seq").alias(sequence),
    ).select(*df.columns)
