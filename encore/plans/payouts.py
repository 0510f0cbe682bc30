"""Two ways to split a month's royalty pool among artists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import columns as C
from encore.plans import model_tables as M
from encore.plans.layers import Layers
from encore.plans.listening import enriched_listens


def artist_payout_shares(spark: SparkSession, root: str) -> DataFrame:
    """Per month and artist, the share of all listens, and the mean share of each listener's listens.

    Events are counted per listener and artist first, so a viral track or a shared account is a few
    rows from then on.
    """
    e = enriched_listens(Layers(spark, root)).where("artist_id IS NOT NULL AND user_id IS NOT NULL")
    own = e.groupBy(C.year_month("valid_from").alias("month"), "user_id", "artist_id").agg(F.count("*").alias("n"))
    part = own.withColumn("part", F.col("n") / F.sum("n").over(Window.partitionBy("month", "user_id")))
    artists = part.groupBy("month", "artist_id").agg(F.sum("n").alias("n"), F.sum("part").alias("parts"))
    month = Window.partitionBy("month")  # one row for each artist; the parts of a listener sum to 1
    return artists.select("month", "artist_id", (F.col("n") / F.sum("n").over(month)).alias("pooled_share"),
                          (F.col("parts") / F.round(F.sum("parts").over(month))).alias("listener_share"))


ARTIST_PAYOUT_SHARES_SQL = f"""
WITH e AS (SELECT strftime(f.valid_from AT TIME ZONE 'UTC', '%Y-%m') AS month, user_id, artist_id
           FROM ({M.LISTEN_HISTORY_SQL}) f JOIN ({M.TRACK_HISTORY_SQL}) t ON t.track_id = f.track_id AND t.valid_to IS NULL
           WHERE f.valid_to IS NULL AND user_id IS NOT NULL AND artist_id IS NOT NULL),
listeners AS (SELECT month, user_id, count(*) AS total FROM e GROUP BY ALL),
months AS (SELECT month, count(*) AS listeners, sum(total) AS total FROM listeners GROUP BY ALL)
SELECT month, artist_id, count(*) / any_value(m.total) AS pooled_share, sum(1 / l.total) / any_value(m.listeners) AS listener_share
FROM e JOIN listeners l USING (month, user_id) JOIN months m USING (month) GROUP BY ALL"""
