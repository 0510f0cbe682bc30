"""Sketch-based reports stay inside their stated error bounds, against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from encore.plans import approx
from encore.plans.layers import Layers


def _open(spark, root):
    return Layers(spark, root).open("listen_history")


def test_track_reach_bounds(spark, sf01):
    est = approx.approx_track_reach(spark, sf01)
    exact = _open(spark, sf01).filter(F.col("track_id").isNotNull()).groupBy("track_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("d"))
    j = est.join(exact, "track_id", "full").collect()
    assert all(r.listens == r.n for r in j)
    errs = [abs(r.listeners_estimate - r.d) / max(r.d, 1) for r in j]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    assert all(r.listeners_estimate == 1 for r in j if r.d == 1)


def test_monthly_active_bounds(spark, sf01):
    est = approx.approx_monthly_active_listeners(spark, sf01)
    f = _open(spark, sf01).withColumn("month", F.date_format("valid_from", "yyyy-MM"))
    exact = f.groupBy("month").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("u"),
                                   F.count_distinct("track_id").alias("t"))
    for r in est.join(exact, "month", "full").collect():
        assert r.listens == r.n
        assert abs(r.listeners_estimate - r.u) <= 0.03 * r.u
        assert abs(r.tracks_estimate - r.t) <= 0.03 * r.t


def test_quantiles_are_observed_values_with_rank_bounds(spark, sf01):
    est = {r.device_type: r for r in approx.listen_duration_quantiles(spark, sf01).collect()}
    f = _open(spark, sf01).filter(F.col("listen_duration").isNotNull())
    groups = {}
    for r in f.select("device_type", "listen_duration").collect():
        groups.setdefault(r.device_type, []).append(r.listen_duration)
    assert set(groups) == set(est)
    for device, values in groups.items():
        n = len(values)
        assert est[device].listens == n
        for q, v in ((0.5, est[device].p50), (0.9, est[device].p90), (0.99, est[device].p99)):
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x < v for x in values) <= (q + 0.01) * n


def test_heavy_hitters(spark, sf01):
    got = {r.track_id: r.listens_estimate for r in approx.approx_top_tracks(spark, sf01).collect()}
    f = _open(spark, sf01).filter(F.col("track_id").isNotNull())
    counts = {r.track_id: r["count"] for r in f.groupBy("track_id").count().collect()}
    total = sum(counts.values())
    for t, c in counts.items():
        if c >= 0.01 * total:
            assert t in got
        if c < 0.005 * total:
            assert t not in got
    assert all(abs(got[t] - counts[t]) <= 0.001 * total for t in got)
    assert 7 in got


def test_stratified_sample(spark, sf01):
    a = approx.stratified_listen_sample(spark, sf01)
    b = approx.stratified_listen_sample(spark, sf01)
    rows = a.collect()
    assert sorted(rows) == sorted(b.collect())
    assert len({r.stream_id for r in rows}) == len(rows)
    sizes = {r.is_carryable: r["count"] for r in _open(spark, sf01).groupBy("is_carryable").count().collect()}
    picked = {}
    for r in rows:
        picked[r.is_carryable] = picked.get(r.is_carryable, 0) + 1
    for stratum, n in sizes.items():
        assert abs(picked.get(stratum, 0) - 0.01 * n) <= 3 * (0.0099 * n) ** 0.5 + 1
