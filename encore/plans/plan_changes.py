"""Listening before and after a change of subscription plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.plans import model_tables as M
from encore.plans.layers import Layers

WINDOW_DAYS = 28


def plan_change_effect(spark: SparkSession, root: str, days: int = WINDOW_DAYS) -> DataFrame:
    """Per kind of plan change, how many there were and the listeners' events in the ``days`` before and after.

    Only changes whose whole window lies within the time of all events count. Events meet changes in
    buckets of one window half, of which a change touches three, so a busy listener's events are
    spread over many tasks and only those near a change are compared with it.
    """
    layers, span = Layers(spark, root), days * 86_400_000_000
    steps = Window.partitionBy("user_id").orderBy("valid_from")
    changes = layers.listener_history.select(
        "user_id", F.unix_micros("valid_from").alias("changed"), F.lag("subscription_type").over(steps).alias("from_plan"),
        F.col("subscription_type").alias("to_plan"), F.row_number().over(steps).alias("place")) \
        .where((F.col("place") > 1) & ~F.col("from_plan").eqNullSafe(F.col("to_plan"))).drop("place")
    events = layers.open("listen_history").select("user_id", F.unix_micros("valid_from").alias("played"))
    first, last = events.agg(F.min("played")), events.agg(F.max("played"))
    inside = changes.where((F.col("changed") - span >= first.scalar()) & (F.col("changed") + span <= last.scalar()))

    def bucket(micros: str) -> Column:
        return F.floor(F.expr(micros) / span)

    near = inside.withColumn("bucket", F.explode(F.sequence(bucket(f"changed - {span}"), bucket(f"changed + {span} - 1"))))
    met = near.join(events.withColumn("bucket", bucket("played")), ["user_id", "bucket"]) \
        .where((F.col("played") >= F.col("changed") - span) & (F.col("played") < F.col("changed") + span))
    before = F.col("played") < F.col("changed")
    plans = ["from_plan", "to_plan"]
    counted = met.groupBy(*plans).agg(F.count_if(before).alias("listens_before"), F.count_if(~before).alias("listens_after"), F.lit(0).cast("long").alias("changes"))
    every = inside.groupBy(*plans).agg(F.lit(0).cast("long").alias("listens_before"), F.lit(0).cast("long").alias("listens_after"), F.count("*").alias("changes"))
    return counted.unionByName(every).groupBy(*plans).agg(*(F.sum(c).alias(c) for c in ("changes", "listens_before", "listens_after")))


PLAN_CHANGE_EFFECT_SQL = f"""
WITH steps AS (SELECT user_id, valid_from AS c, lag(subscription_type) OVER w AS from_plan, subscription_type AS to_plan, row_number() OVER w AS place
               FROM ({M.LISTENER_HISTORY_SQL}) WINDOW w AS (PARTITION BY user_id ORDER BY valid_from)),
events AS (SELECT user_id, valid_from AS t FROM ({M.LISTEN_HISTORY_SQL}) WHERE valid_to IS NULL),
changes AS (SELECT * FROM steps WHERE place > 1 AND from_plan IS DISTINCT FROM to_plan
            AND c - INTERVAL {WINDOW_DAYS} DAYS >= (SELECT min(t) FROM events) AND c + INTERVAL {WINDOW_DAYS} DAYS <= (SELECT max(t) FROM events)),
counted AS (SELECT ch.user_id, ch.c, from_plan, to_plan, count(*) FILTER (t < c) AS b, count(*) FILTER (t >= c) AS a
            FROM changes ch LEFT JOIN events e ON e.user_id = ch.user_id AND t >= c - INTERVAL {WINDOW_DAYS} DAYS AND t < c + INTERVAL {WINDOW_DAYS} DAYS
            GROUP BY ALL)
SELECT from_plan, to_plan, count(*) AS changes, sum(b) AS listens_before, sum(a) AS listens_after FROM counted GROUP BY ALL"""
