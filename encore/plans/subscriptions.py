"""How long listeners stay subscribed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.plans import model_tables as M
from encore.plans.layers import Layers

PERIOD_DAYS = 30
AS_OF = dt.date(2025, 12, 31)


def subscription_survival(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per plan and 30-day period of tenure: listeners still at risk, departures, and the share that
    stays beyond it (Kaplan-Meier), so listeners who haven't left count for as long as they were seen."""
    end = F.lit(as_of)
    known = Layers(spark, root).open("listener_history").where(
        (F.col("start_date") <= end) & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date"))))
    left = F.coalesce(F.col("end_date") <= end, F.lit(False))
    tenure = F.floor(F.datediff(F.when(left, F.col("end_date")).otherwise(end), "start_date") / PERIOD_DAYS).cast("int")
    ended = known.groupBy("subscription_type", tenure.alias("period")).agg(F.count("*").alias("n"), F.count_if(left).alias("departures"))
    plans = ended.groupBy("subscription_type").agg(F.max("period").alias("longest"))
    gaps = plans.select("subscription_type", F.explode(F.sequence(F.lit(0), "longest")).alias("period"), F.lit(0).alias("n"), F.lit(0).alias("departures"))
    periods = ended.unionByName(gaps).groupBy("subscription_type", "period").agg(F.sum("n").alias("n"), F.sum("departures").alias("departures"))
    plan = Window.partitionBy("subscription_type")
    at_risk = F.sum("n").over(plan.orderBy(F.desc("period")))
    risks = periods.withColumn("at_risk", at_risk).withColumn("stay", 1 - F.col("departures") / F.col("at_risk"))
    return risks.select("subscription_type", "period", "at_risk", "departures", F.product("stay").over(plan.orderBy("period")).alias("survival"))


SUBSCRIPTION_SURVIVAL_SQL = f"""
WITH known AS (SELECT subscription_type, coalesce(end_date <= DATE '{AS_OF}', false) AS gone,
                      CAST(floor(date_diff('day', start_date, CASE WHEN end_date <= DATE '{AS_OF}' THEN end_date ELSE DATE '{AS_OF}' END) / {PERIOD_DAYS}.0) AS INTEGER) AS tenure
               FROM ({M.LISTENER_HISTORY_SQL})
               WHERE valid_to IS NULL AND start_date <= DATE '{AS_OF}' AND (end_date IS NULL OR end_date >= start_date)),
periods AS (SELECT subscription_type, CAST(unnest(range(max(tenure) + 1)) AS INTEGER) AS period FROM known GROUP BY 1),
counted AS (SELECT p.subscription_type, period, count(*) FILTER (tenure >= period) AS at_risk, count(*) FILTER (gone AND tenure = period) AS departures
            FROM periods p JOIN known k ON k.subscription_type IS NOT DISTINCT FROM p.subscription_type GROUP BY 1, 2)
SELECT *, product(1 - departures / at_risk) OVER (PARTITION BY subscription_type ORDER BY period) AS survival FROM counted"""
