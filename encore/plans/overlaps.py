"""Accounts that play several things at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.plans import model_tables as M
from encore.plans.layers import Layers

DAY = 86_400_000_000


def simultaneous_listens(spark: SparkSession, root: str) -> DataFrame:
    """Per listener with overlapping events: how many overlap, the most at one instant, and for how long.

    Starts and ends are swept in time order, ends first where they meet. Each day of a listener is a group of
    its own, so the busiest account is spread over many tasks. All steps within a day share one shuffle.
    Only days into or out of which an event runs need to know of other days: the count of events still
    running when they begin, and the listener's next start or end.
    An event overlaps no other if it runs alone from its start and the next thing to come is an end, its own.
    """
    events = Layers(spark, root).open("listen_history").where("user_id IS NOT NULL AND listen_duration > 0").select(
        "user_id", F.unix_micros("valid_from").alias("start"), F.col("listen_duration").cast("long").alias("seconds"))
    both = F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                            F.struct((F.col("start") + F.col("seconds") * 1_000_000).alias("at"), F.lit(-1).alias("change"))))
    moments = events.select("user_id", both).withColumn("day", F.floor(F.col("at") / DAY)).repartition("user_id", "day")
    days = Window.partitionBy("user_id").orderBy("day")
    carried = moments.groupBy("user_id", "day").agg(F.sum("change").alias("more"), F.min(F.struct("at", "change")).alias("first")) \
        .select("user_id", "day", "more", F.coalesce(F.sum("more").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("running"),
                F.lead("first").over(days).alias("next_day")).where("running > 0 OR running + more > 0").drop("more")
    day = Window.partitionBy("user_id", "day").orderBy("at", "change")
    within = moments.select("*", F.sum("change").over(day.rowsBetween(Window.unboundedPreceding, 0)).alias("more"),
                            F.lead(F.struct("at", "change")).over(day).alias("next"))
    swept = within.join(carried, ["user_id", "day"], "left").select(
        "user_id", "at", "change", (F.coalesce("running", F.lit(0)) + F.col("more")).alias("active"), F.coalesce("next", "next_day").alias("next"))
    starts = F.col("change") == 1
    alone = starts & (F.col("active") == 1) & (F.col("next.change") == -1)
    return swept.groupBy("user_id").agg(
        F.count_if(starts).alias("listens"), (F.count_if(starts) - F.count_if(alone)).alias("overlapping_listens"), F.max("active").alias("peak_listens"),
        (F.sum(F.when(F.col("active") > 1, F.col("next.at") - F.col("at"))) / 1_000_000).alias("overlap_seconds")).where("peak_listens > 1")


SIMULTANEOUS_LISTENS_SQL = f"""
WITH e AS (SELECT stream_id, user_id, epoch_us(valid_from) AS s, epoch_us(valid_from) + listen_duration::BIGINT * 1000000 AS t
           FROM ({M.LISTEN_HISTORY_SQL}) WHERE valid_to IS NULL AND user_id IS NOT NULL AND listen_duration > 0),
met AS (SELECT DISTINCT a.user_id, a.stream_id FROM e a JOIN e b ON a.user_id = b.user_id AND a.stream_id <> b.stream_id AND a.s < b.t AND b.s < a.t),
cuts AS (SELECT user_id, cut, lead(cut) OVER (PARTITION BY user_id ORDER BY cut) AS until FROM (SELECT user_id, s AS cut FROM e UNION SELECT user_id, t FROM e)),
busy AS (SELECT c.user_id, c.cut, until, count(*) AS n FROM cuts c JOIN e ON e.user_id = c.user_id AND s <= c.cut AND t > c.cut GROUP BY ALL)
SELECT m.user_id, (SELECT count(*) FROM e WHERE e.user_id = m.user_id) AS listens, count(*) AS overlapping_listens,
       (SELECT max(n) FROM busy b WHERE b.user_id = m.user_id) AS peak_listens,
       (SELECT sum(until - cut) / 1e6 FROM busy b WHERE b.user_id = m.user_id AND n > 1) AS overlap_seconds
FROM met m GROUP BY m.user_id"""
