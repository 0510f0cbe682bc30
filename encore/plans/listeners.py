"""Listener-centric reports: profile snapshots, plan changes, subscriptions and emails."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import columns as C
from encore.operators import history
from encore.plans import model_tables as M
from encore.plans.layers import Layers
from encore.plans.listening import REPORT_END, REPORT_START
from encore.sources import feeds

SNAPSHOT_AT = dt.datetime(2025, 1, 1)
CHANGES_FROM = dt.datetime(2025, 1, 1)
CHANGES_TO = dt.datetime(2025, 7, 1)

PROFILE_COLUMNS = ["user_name", "country", "subscription_type", "start_date", "end_date"]


def _instant(t: dt.datetime):
    """A UTC instant as a timestamp literal (the session time zone is UTC)."""
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def snapshot(listener_history: DataFrame, at: dt.datetime) -> DataFrame:
    """Every listener's version valid at ``at`` (listeners that started later are absent)."""
    return history.valid_at(listener_history, _instant(at)).select(
        "user_id", *PROFILE_COLUMNS, "valid_from")


def listener_snapshot_as_of(spark: SparkSession, root: str, at: dt.datetime = SNAPSHOT_AT) -> DataFrame:
    """Listener profiles as they stood at an instant (default 2025-01-01 00:00 UTC)."""
    return snapshot(Layers(spark, root).listener_history, at)


def listener_changes_between(spark: SparkSession, root: str, t1: dt.datetime = CHANGES_FROM,
                             t2: dt.datetime = CHANGES_TO) -> DataFrame:
    """Listeners added, removed or changed between two instants, with plan before and after."""
    h = Layers(spark, root).listener_history
    a = snapshot(h, t1).select("user_id", *[F.col(c).alias(f"a_{c}") for c in PROFILE_COLUMNS])
    b = snapshot(h, t2).select("user_id", *[F.col(c).alias(f"b_{c}") for c in PROFILE_COLUMNS])
    j = a.withColumn("_a", F.lit(True)).join(b.withColumn("_b", F.lit(True)), "user_id", "full")
    same = F.lit(True)
    for c in PROFILE_COLUMNS:
        same = same & F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
    kind = (F.when(F.col("_a").isNull(), F.lit("added"))
            .when(F.col("_b").isNull(), F.lit("removed"))
            .when(~same, F.lit("changed")))
    return j.select(
        "user_id", kind.alias("change_type"),
        F.col("a_subscription_type").alias("subscription_before"),
        F.col("b_subscription_type").alias("subscription_after"),
    ).filter(F.col("change_type").isNotNull())


def plan_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of plan changes between consecutive listener versions, from plan to plan."""
    h = Layers(spark, root).listener_history
    w = Window.partitionBy("user_id").orderBy("valid_from")
    steps = h.select(
        "user_id", F.lag("subscription_type").over(w).alias("from_plan"),
        F.col("subscription_type").alias("to_plan"), F.row_number().over(w).alias("pos"))
    changed = steps.filter((F.col("pos") > 1) & ~F.col("from_plan").eqNullSafe(F.col("to_plan")))
    return changed.groupBy("from_plan", "to_plan").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("user_id").alias("listeners"))


def subscription_daily_counts(spark: SparkSession, root: str, start: dt.date = REPORT_START,
                              end: dt.date = REPORT_END) -> DataFrame:
    """Listeners per subscription plan on each day, by the version valid at midnight UTC.

    Each version adds +1 to its plan on the first midnight it covers and -1 after the
    last; a running sum per plan over the days of the range gives the daily counts, so no
    version is expanded to one row per day.
    """
    h = Layers(spark, root).listener_history
    frm = F.col("valid_from")
    first = F.when(F.to_timestamp(F.to_date(frm)) == frm, F.to_date(frm)).otherwise(F.date_add(F.to_date(frm), 1))
    to = F.col("valid_to")
    last = F.when(to.isNull(), F.lit(end)).when(
        F.to_timestamp(F.to_date(to)) == to, F.date_sub(F.to_date(to), 1)).otherwise(F.to_date(to))
    spans = h.select("subscription_type", F.greatest(first, F.lit(start)).alias("s"),
                     F.least(last, F.lit(end)).alias("e")).filter(F.col("s") <= F.col("e"))
    deltas = spans.select("subscription_type", F.col("s").alias("day"), F.lit(1).alias("delta")).unionByName(
        spans.select("subscription_type", F.date_add("e", 1).alias("day"), F.lit(-1).alias("delta")))
    per_plan_day = deltas.groupBy("subscription_type", "day").agg(F.sum("delta").alias("delta"))
    plans = per_plan_day.select("subscription_type").distinct()
    grid = plans.select("subscription_type", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"),
                        F.lit(0).cast("long").alias("delta"))
    all_days = per_plan_day.unionByName(grid).groupBy("subscription_type", "day").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy("subscription_type").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counts = all_days.select("day", "subscription_type", F.sum("delta").over(w).cast("long").alias("listeners"))
    return counts.filter((F.col("listeners") > 0) & (F.col("day") <= F.lit(end)))


def listener_current_mix(spark: SparkSession, root: str) -> DataFrame:
    """Current listeners per country and plan, and how many of them have an end date."""
    cur = Layers(spark, root).open("listener_history")
    return cur.groupBy("country", "subscription_type").agg(
        F.count(F.lit(1)).alias("listeners"), F.count("end_date").alias("ended"))


# ---------------------------------------------------------------- emails

def check_emails(emails: DataFrame) -> DataFrame:
    """Every captured address with ``is_valid`` by the project's address pattern."""
    return emails.select("user_id", "email", "captured_at", "channel",
                         C.is_valid_email("email").alias("is_valid"))


def listener_email_check(spark: SparkSession, root: str) -> DataFrame:
    """Flag every captured listener email address as well-formed or not."""
    return check_emails(feeds.read_table(spark, root, "listener_emails"))


def email_failures_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Malformed addresses per capture channel."""
    checked = listener_email_check(spark, root)
    g = checked.groupBy("channel").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("is_valid")).alias("invalid"))
    return g.withColumn("invalid_share", F.col("invalid") / F.col("rows"))


def listener_latest_email(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's most recently captured well-formed address (ties to the greatest
    address, then channel), as a map-side combinable max over a struct."""
    valid = listener_email_check(spark, root).filter("is_valid")
    best = valid.groupBy("user_id").agg(F.max(F.struct("captured_at", "email", "channel")).alias("b"))
    return best.select("user_id", "b.email", "b.captured_at", "b.channel")


# ---------------------------------------------------------------- SQL statements

_LH = M.LISTENER_HISTORY_SQL


def _snapshot_sql(ts: str) -> str:
    return f"""
SELECT user_id, user_name, country, subscription_type, start_date, end_date, valid_from
FROM ({_LH}) WHERE valid_from <= TIMESTAMPTZ '{ts}+00' AND (valid_to IS NULL OR TIMESTAMPTZ '{ts}+00' < valid_to)"""


LISTENER_SNAPSHOT_AS_OF_SQL = _snapshot_sql("2025-01-01 00:00:00")

LISTENER_CHANGES_BETWEEN_SQL = f"""
WITH a AS ({_snapshot_sql("2025-01-01 00:00:00")}), b AS ({_snapshot_sql("2025-07-01 00:00:00")})
SELECT coalesce(a.user_id, b.user_id) AS user_id,
       CASE WHEN a.user_id IS NULL THEN 'added' WHEN b.user_id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       a.subscription_type AS subscription_before, b.subscription_type AS subscription_after
FROM a FULL JOIN b ON a.user_id = b.user_id
WHERE a.user_id IS NULL OR b.user_id IS NULL
   OR a.user_name IS DISTINCT FROM b.user_name OR a.country IS DISTINCT FROM b.country
   OR a.subscription_type IS DISTINCT FROM b.subscription_type
   OR a.start_date IS DISTINCT FROM b.start_date OR a.end_date IS DISTINCT FROM b.end_date"""

PLAN_TRANSITIONS_SQL = f"""
SELECT from_plan, to_plan, count(*) AS transitions, count(DISTINCT user_id) AS listeners
FROM (SELECT user_id, lag(subscription_type) OVER w AS from_plan, subscription_type AS to_plan,
             row_number() OVER w AS pos
      FROM ({_LH}) WINDOW w AS (PARTITION BY user_id ORDER BY valid_from))
WHERE pos > 1 AND from_plan IS DISTINCT FROM to_plan GROUP BY ALL"""

SUBSCRIPTION_DAILY_COUNTS_SQL = f"""
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT d.day, h.subscription_type, count(*) AS listeners
FROM days d JOIN ({_LH}) h
  ON h.valid_from <= CAST(d.day AS TIMESTAMP) AT TIME ZONE 'UTC'
 AND (h.valid_to IS NULL OR CAST(d.day AS TIMESTAMP) AT TIME ZONE 'UTC' < h.valid_to)
GROUP BY ALL"""

LISTENER_CURRENT_MIX_SQL = f"""
SELECT country, subscription_type, count(*) AS listeners, count(end_date) AS ended
FROM ({_LH}) WHERE valid_to IS NULL GROUP BY ALL"""

_EMAIL_OK = r"coalesce(regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\n?'), false)"

LISTENER_EMAIL_CHECK_SQL = f"""
SELECT user_id, email, captured_at, channel, {_EMAIL_OK} AS is_valid FROM listener_emails"""

EMAIL_FAILURES_BY_CHANNEL_SQL = f"""
SELECT channel, count(*) AS rows, count_if(NOT {_EMAIL_OK}) AS invalid,
       count_if(NOT {_EMAIL_OK}) / count(*) AS invalid_share
FROM listener_emails GROUP BY channel"""

LISTENER_LATEST_EMAIL_SQL = f"""
SELECT user_id, email, captured_at, channel FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY captured_at DESC, email DESC, channel DESC) AS rn
  FROM listener_emails WHERE {_EMAIL_OK}) WHERE rn = 1"""
