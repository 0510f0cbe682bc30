"""Cheap estimates over the listening fact: sketches, heavy hitters, quantiles, samples.

All of them are single aggregation passes whose per-group state has a fixed size
(HyperLogLog sketches, quantile summaries), so memory does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import columns as C
from encore.plans import model_tables as _M
from encore.plans.layers import Layers

# Relative standard deviations of the distinct-count sketches: 3 sigma stays inside the
# advertised error bounds (5% per track, 3% per month).
TRACK_REACH_LOG_SIZE = 13  # 1.1% with 2^13 registers; sketches of tracks with few listeners stay small
MONTHLY_RSD = 0.005
# Rank accuracy of the quantile summaries: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.01
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 7


def _open_listens(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).open("listen_history")


def approx_track_reach(spark: SparkSession, root: str) -> DataFrame:
    """Exact events and estimated distinct listeners per track."""
    f = _open_listens(spark, root).filter(F.col("track_id").isNotNull())
    return f.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("listens"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(TRACK_REACH_LOG_SIZE))).alias("listeners_estimate"))


def approx_monthly_active_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Exact events and estimated distinct listeners and tracks per month."""
    f = _open_listens(spark, root)
    return f.groupBy(C.year_month("valid_from").alias("month")).agg(
        F.count(F.lit(1)).alias("listens"),
        F.approx_count_distinct("user_id", MONTHLY_RSD).alias("listeners_estimate"),
        F.approx_count_distinct("track_id", MONTHLY_RSD).alias("tracks_estimate"))


def listen_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of seconds listened per device type;
    each value is a duration that occurs in its group."""
    f = _open_listens(spark, root).filter(F.col("listen_duration").isNotNull())
    g = f.groupBy("device_type").agg(
        F.count(F.lit(1)).alias("listens"),
        F.percentile_approx("listen_duration", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"))
    return g.select("device_type", "listens", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def approx_top_tracks(spark: SparkSession, root: str, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Tracks holding at least 1% of all listening events, with their event counts.

    Counts combine map-side (one small counter per track and partition); the threshold is
    a scalar subquery over the same counts, whose shuffles Spark reuses at run time, so the
    listens are read once and nothing is looped over on the driver.
    """
    f = _open_listens(spark, root).filter(F.col("track_id").isNotNull())
    counts = f.groupBy("track_id").agg(F.count(F.lit(1)).alias("listens_estimate"))
    total = counts.agg(F.sum("listens_estimate")).scalar()
    return counts.filter(F.col("listens_estimate") >= F.lit(share) * total)


def stratified_listen_sample(spark: SparkSession, root: str, fraction: float = SAMPLE_FRACTION,
                             seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible 1% sample of listening events in every device carry class.

    A row is kept when a seeded hash of its event id falls under the fraction: the draw
    is per row, independent of partitioning, and the same seed gives the same rows.
    """
    f = _open_listens(spark, root)
    u = F.xxhash64(F.col("stream_id"), F.col("is_carryable"), F.lit(seed)).bitwiseAND(
        F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return f.filter(u < F.lit(fraction))


# ---------------------------------------------------------------- SQL statements

APPROX_TOP_TRACKS_SQL = f"""
WITH c AS (SELECT track_id, count(*) AS listens_estimate FROM ({_M.LISTEN_HISTORY_SQL})
           WHERE valid_to IS NULL AND track_id IS NOT NULL GROUP BY track_id)
SELECT track_id, listens_estimate FROM c WHERE listens_estimate >= 0.01 * (SELECT sum(listens_estimate) FROM c)"""
