"""Figures as they were first reported against what is known now.

Events come late and are corrected, so a month's figures keep moving after its report. Arrival time
says what was known when; event time says which month an event belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import columns as C
from encore.operators import history
from encore.plans import model_tables as M
from encore.plans.layers import Layers

GRACE_DAYS = 5
NOW = "now"


def monthly_restatements(spark: SparkSession, root: str, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Per month, its events and seconds in the first report and today, and events added and removed since.

    A month's first report was drawn ``grace_days`` after its end from what had arrived by then. An
    event can only be in reports of months that its changes name, so each event's history is built
    for these alone, and once more from all changes; all of this happens where its rows are.
    """
    rows = Layers(spark, root).arrivals("listens").where("stream_id IS NOT NULL AND stream_timestamp IS NOT NULL")
    months = F.collect_set(C.year_month("stream_timestamp")).over(Window.partitionBy("stream_id"))
    drawn = F.add_months(F.to_date(F.concat("report", F.lit("-01"))), 1) + F.expr(f"INTERVAL {grace_days} DAYS")
    seen = rows.withColumn("months", months).withColumn("report", F.explode(F.array_append("months", F.lit(NOW)))).drop("months").where((F.col("report") == NOW) | (F.col("arrived_at") < drawn.cast("timestamp")))
    known = history.open_versions(history.versions(seen, ["stream_id", "report"], "stream_timestamp", exclude=["arrived_at"]))
    first, current = F.col("report") != NOW, F.col("report") == NOW
    events = known.withColumn("month", C.year_month("valid_from")).where(current | (F.col("report") == F.col("month"))) \
        .groupBy("stream_id", "month").agg(F.bool_or(first).alias("first"), F.bool_or(current).alias("current"),
                                           F.max(F.when(first, F.col("listen_duration"))).alias("first_duration"),
                                           F.max(F.when(current, F.col("listen_duration"))).alias("current_duration"))
    return events.groupBy("month").agg(
        F.count_if("first").alias("first_listens"), F.count_if("current").alias("current_listens"),
        F.count_if(F.expr("current AND NOT first")).alias("added_listens"), F.count_if(F.expr("first AND NOT current")).alias("removed_listens"),
        F.sum("first_duration").alias("first_seconds"), F.sum("current_duration").alias("current_seconds"))


_SEEN_SQL = f"""
SELECT {{'report': m.month, 'stream_id': stream_id}} AS k, user_id, track_id, date_key, listen_duration, device_type, stream_timestamp
FROM listen_feed JOIN (
    SELECT DISTINCT strftime(stream_timestamp AT TIME ZONE 'UTC', '%Y-%m') AS month,
           (date_trunc('month', stream_timestamp AT TIME ZONE 'UTC') + INTERVAL 1 MONTH + INTERVAL {GRACE_DAYS} DAYS) AT TIME ZONE 'UTC' AS drawn
    FROM listen_feed WHERE stream_timestamp IS NOT NULL
    UNION ALL SELECT '{NOW}', TIMESTAMPTZ '9999-01-01') m ON arrived_at < m.drawn
WHERE stream_id IS NOT NULL"""

MONTHLY_RESTATEMENTS_SQL = f"""
WITH known AS (SELECT k.report AS report, k.stream_id AS stream_id, listen_duration,
                      strftime(valid_from AT TIME ZONE 'UTC', '%Y-%m') AS month
               FROM ({M._history_sql(_SEEN_SQL, "k", "stream_timestamp", ["user_id", "track_id", "date_key", "listen_duration", "device_type"])})
               WHERE valid_to IS NULL),
f AS (SELECT * FROM known WHERE report = month), c AS (SELECT * FROM known WHERE report = '{NOW}')
SELECT month, count(f.stream_id) AS first_listens, count(c.stream_id) AS current_listens,
       count(*) FILTER (f.stream_id IS NULL) AS added_listens, count(*) FILTER (c.stream_id IS NULL) AS removed_listens,
       sum(f.listen_duration) AS first_seconds, sum(c.listen_duration) AS current_seconds
FROM f FULL JOIN c USING (stream_id, month) GROUP BY month"""
