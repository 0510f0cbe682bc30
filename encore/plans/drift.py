"""How much historical context changes the picture: listens whose dimension values at
listening time differ from the dimensions' current values, per month of listening."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import columns as C
from encore.plans import model_tables as _M
from encore.plans.layers import Layers

# Dimension columns whose value at listening time is compared with the current one.
COMPARED = ["artist_name", "genre", "track_name", "album_name", "user_name", "country", "subscription_type"]


def _differs(col: str) -> Column:
    return ~F.col(col).eqNullSafe(F.col(f"now_{col}"))


def wide_table_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month of listening: listens, and how many of them saw a different genre,
    plan, country or any compared dimension value then than now."""
    listens = Layers(spark, root).wide("as_of_and_current")
    anything = F.lit(False)
    for c in COMPARED:
        anything = anything | _differs(c)
    return listens.groupBy(C.year_month("listened_at").alias("month")).agg(
        F.count(F.lit(1)).alias("listens"),
        F.count_if(_differs("genre")).alias("genre_changed"),
        F.count_if(_differs("subscription_type")).alias("plan_changed"),
        F.count_if(_differs("country")).alias("country_changed"),
        F.count_if(anything).alias("any_changed"),
    )


def _distinct(col: str) -> str:
    return f"a.{col} IS DISTINCT FROM c.{col}"


WIDE_TABLE_DRIFT_SQL = f"""
SELECT strftime(f.valid_from AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS listens,
       count_if({_distinct("genre")}) AS genre_changed,
       count_if({_distinct("subscription_type")}) AS plan_changed,
       count_if({_distinct("country")}) AS country_changed,
       count_if({" OR ".join(_distinct(c) for c in COMPARED)}) AS any_changed
FROM (SELECT * FROM ({_M.LISTEN_HISTORY_SQL}) WHERE valid_to IS NULL) f
JOIN ({_M.LISTEN_WIDE_AS_OF_SQL}) a ON a.stream_id = f.stream_id
JOIN ({_M.LISTEN_WIDE_CURRENT_SQL}) c ON c.stream_id = f.stream_id
GROUP BY 1"""
