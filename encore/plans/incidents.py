"""Alerts on data quality: when a rule starts failing too often, when it recovers, and how bad it got."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.sources.published import exists

LIMIT, WINDOW_DAYS = 0.05, 28
KEY = ["dataset", "rule", "opened_on"]


def incidents(counts: DataFrame, limit: float = LIMIT, days: int = WINDOW_DAYS) -> DataFrame:
    """Unbroken runs of days on which a rule's failures were above ``limit`` of the last ``days`` days' rows.

    ``counts`` are stored rule counts (dataset, rule, batch_at, passed, failed). Every day between a
    dataset's first and last batch is checked. ``closed_on`` is null while the last day is in breach.
    """
    daily = counts.groupBy("dataset", "rule", F.to_date("batch_at").alias("day")).agg(F.sum("passed").alias("passed"), F.sum("failed").alias("failed"))
    span = daily.groupBy("dataset").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    grid = daily.select("dataset", "rule").distinct().join(span, "dataset").select("dataset", "rule", "last", F.explode(F.sequence("first", "last")).alias("day"))
    recent = Window.partitionBy("dataset", "rule").orderBy("day").rowsBetween(1 - days, 0)  # every day has one row
    shares = grid.join(daily, ["dataset", "rule", "day"], "left").withColumn("share", F.sum("failed").over(recent) / F.nullif(
        F.sum("failed").over(recent) + F.sum("passed").over(recent), F.lit(0)))
    place = F.row_number().over(Window.partitionBy("dataset", "rule").orderBy("day"))
    runs = shares.where(F.col("share") > limit).withColumn("run", F.date_sub("day", place))
    return runs.groupBy("dataset", "rule", "run").agg(
        F.min("day").alias("opened_on"), F.when(F.max("day") < F.max("last"), F.date_add(F.max("day"), 1)).alias("closed_on"),
        F.max("share").alias("peak_share")).drop("run").select(*KEY, "closed_on", "peak_share")


def record(spark: SparkSession, found: DataFrame, table: str) -> DataFrame:
    """Append to the alert table what is new since the last call: incidents that opened, closed or got
    worse. Returns every incident once, as last recorded; a call that finds nothing new appends nothing."""
    known = read(spark, table, found)
    fresh = found.join(known.withColumn("known", F.struct("closed_on", "peak_share")).select(*KEY, "known"), KEY, "left") \
        .where(~F.struct("closed_on", "peak_share").eqNullSafe(F.col("known"))).drop("known").withColumn("recorded_at", F.current_timestamp())
    rows = fresh.persist()
    if not rows.isEmpty():
        rows.write.mode("append").parquet(table)
    rows.unpersist()
    return read(spark, table, found)


def read(spark: SparkSession, table: str, like: DataFrame) -> DataFrame:
    """The newest state of every incident in the alert table."""
    if not exists(spark, table):
        return spark.createDataFrame([], like.schema)
    newest = spark.read.parquet(table).groupBy(*KEY).agg(F.max_by(F.struct("closed_on", "peak_share"), "recorded_at").alias("last"))
    return newest.select(*KEY, "last.*")
