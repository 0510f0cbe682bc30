"""Change-feed cases for type 2 history and type 1 current state.

Each case holds on one key; it must give the same result as one batch, as two batches
and with the batches swapped (history is recomputed from the whole change log).
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from encore.operators import history

SCHEMA = "k INT, v STRING, seq INT"

# case: batch 1, batch 2, expected type 2 versions (v, from, to), expected type 1 (v, seq)
CASES = {
    "change": ([("A", 1)], [("B", 3)], [("A", 1, 3), ("B", 3, None)], ("B", 3)),
    "late arrival": ([("B", 3)], [("A", 1)], [("A", 1, 3), ("B", 3, None)], ("B", 3)),
    "exact duplicate": ([("A", 1)], [("A", 1)], [("A", 1, None)], ("A", 1)),
    "no-op update": ([("A", 1)], [("A", 5)], [("A", 1, None)], ("A", 5)),
    "late row splits a collapsed run": (
        [("A", 1), ("A", 5)], [("B", 3)], [("A", 1, 3), ("B", 3, 5), ("A", 5, None)], ("A", 5)),
    "tie": ([("A", 1)], [("B", 1)], [("B", 1, None)], ("B", 1)),
    "change to NULL": ([("A", 1)], [(None, 2)], [("A", 1, 2), (None, 2, None)], (None, 2)),
    "NULL first payload": ([(None, 1)], [("A", 2)], [(None, 1, 2), ("A", 2, None)], ("A", 2)),
    "NULL sequence rejected": ([("A", 1)], [("B", None)], [("A", 1, None)], ("A", 1)),
}


def _rows(spark, batches):
    data = [(7, v, s) for batch in batches for v, s in batch]
    return spark.createDataFrame(data, SCHEMA)


@pytest.mark.parametrize("name", list(CASES))
@pytest.mark.parametrize("swap", [False, True])
def test_change_cases(spark, name, swap):
    b1, b2, scd2, scd1 = CASES[name]
    log = _rows(spark, [b2, b1] if swap else [b1, b2])
    got2 = sorted(
        ((r.v, r.valid_from, r.valid_to) for r in history.versions(log, "k", "seq").collect()),
        key=lambda t: t[1],
    )
    assert got2 == sorted(scd2, key=lambda t: t[1])
    got1 = [(r.v, r.seq) for r in history.latest(log, "k", "seq").collect()]
    assert got1 == [scd1]


def test_rejects_reason(spark):
    log = spark.createDataFrame([(None, "A", 1), (1, "B", None), (None, "C", None), (2, "D", 4)], SCHEMA)
    got = sorted((r.v, r.reason) for r in history.rejects(log, "k", "seq").collect())
    assert got == [("A", "null_key"), ("B", "null_sequence"), ("C", "null_key")]


def test_intervals_contiguous_and_one_open(spark, sf001):
    from encore.plans.layers import Layers

    h = Layers(spark, sf001).listener_history
    per_key = h.groupBy("user_id").agg(
        F.count_if(F.col("valid_to").isNull()).alias("open"), F.count(F.lit(1)).alias("n"))
    assert per_key.filter("open <> 1").count() == 0
    from pyspark.sql import Window

    w = Window.partitionBy("user_id").orderBy("valid_from")
    gaps = h.withColumn("nxt", F.lead("valid_from").over(w)).filter(
        F.col("nxt").isNotNull() & (F.col("nxt") != F.col("valid_to")))
    assert gaps.count() == 0


def test_history_plan_has_one_exchange(spark, sf001):
    from encore.plans.layers import Layers

    plan = Layers(spark, sf001).listen_history._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 1
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan


def test_composite_keys_and_excluded_columns(spark):
    """Made-up plays per shop and shelf; the note never opens a version and never comes out."""
    rows = [("a", 1, 1, "x", "first"), ("a", 1, 2, "x", "other note"), ("a", 1, 3, "y", None), ("a", 2, 1, "x", "n"),
            ("b", 1, 1, "x", "n"), ("a", None, 1, "z", "n"), (None, 1, 1, "z", "n"), ("b", 1, 1, "w", "loses")]
    df = spark.createDataFrame(rows, "shop string, shelf int, seq int, item string, note string")
    made = history.versions(df, ["shop", "shelf"], "seq", exclude=["note"])
    assert made.columns == ["shop", "shelf", "item", "valid_from", "valid_to"]
    assert sorted(map(tuple, made.collect()), key=str) == sorted(
        [("a", 1, "x", 1, 3), ("a", 1, "y", 3, None), ("a", 2, "x", 1, None), ("b", 1, "x", 1, None)], key=str)
    fates = {(r.shop, r.shelf, r.seq, r.item): r.fate for r in history.fates(df, ["shop", "shelf"], "seq", exclude=["note"]).collect()}
    assert fates == {("a", 1, 1, "x"): "version", ("a", 1, 2, "x"): "unchanged", ("a", 1, 3, "y"): "version",
                     ("a", 2, 1, "x"): "version", ("b", 1, 1, "x"): "version", ("b", 1, 1, "w"): "superseded"}
    assert sorted(r.reason for r in history.rejects(df, ["shop", "shelf"], "seq").collect()) == ["null_key", "null_key"]
