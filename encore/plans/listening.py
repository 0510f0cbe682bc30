"""Listening reports over the gold layer.

Inputs are the open (current) versions of the history tables, so each listening event is
counted once. Grouped reports aggregate map-side before any shuffle, which keeps the
viral track and the shared account from landing whole in one task; distinct counts are
rewritten by Spark into a pre-aggregation on (group, value).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import columns as C
from encore.operators import sequences, star
from encore.plans import model_tables as _M
from encore.plans.layers import Layers

REPORT_START = dt.date(2024, 1, 1)
REPORT_END = dt.date(2025, 12, 31)

# Main genres that get their own column in the country x genre matrix: column, genre text.
MAIN_GENRES = [
    ("pop", "Pop"), ("rock", "Rock"), ("jazz", "Jazz"), ("hip_hop", "Hip-Hop"),
    ("electronic", "Electronic"), ("classical", "Classical"), ("country_music", "Country"),
    ("r_and_b", "R&B"), ("folk", "Folk"), ("metal", "Metal"), ("latin", "Latin"),
    ("reggae", "Reggae"),
]

SKIP_SECONDS = 30


def _count() -> Column:
    return F.count(F.lit(1))


def _seconds() -> Column:
    return F.sum("listen_duration")


def _listeners() -> Column:
    return F.count_distinct("user_id")


def open_listens(layers: Layers) -> DataFrame:
    return layers.open("listen_history")


def enriched_listens(layers: Layers, *track_columns: str, genre: bool = False, country: bool = False) -> DataFrame:
    """Open listen versions with their track's current artist and ``track_columns`` (and genre, and
    listener country). Track and artist are joined to each other first, so the fact is shuffled
    once per dimension key."""
    f = open_listens(layers)
    t = layers.open("track_history").select(F.col("track_id").alias("_tid"), "artist_id", *track_columns)
    if genre:
        a = layers.open("artist_history").select(F.col("artist_id").alias("_aid"), "genre")
        t = t.join(a, t["artist_id"] == a["_aid"], "left").drop("_aid")
    out = f.join(t, f["track_id"] == t["_tid"], "left").drop("_tid")
    if country:
        u = layers.open("listener_history").select(F.col("user_id").alias("_uid"), "country")
        out = out.join(u, out["user_id"] == u["_uid"], "left").drop("_uid")
    return out


def _with_tracks(listens: DataFrame, layers: Layers, *columns: str) -> DataFrame:
    """Listens with columns of their track's current version; those without a track stay."""
    t = layers.open("track_history").select(F.col("track_id").alias("_tid"), *columns)
    return listens.join(t, listens["track_id"] == t["_tid"], "left").drop("_tid")


def _top_k(df: DataFrame, part: str, score: str, tie: str, k: int) -> DataFrame:
    w = Window.partitionBy(part).orderBy(F.col(score).desc(), F.col(tie).asc())
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


# ---------------------------------------------------------------- reports

def listening_by_genre_and_plan(spark: SparkSession, root: str) -> DataFrame:
    """Listening events and seconds per artist genre and listener subscription type."""
    wide = Layers(spark, root).wide("current")
    return wide.groupBy("genre", "subscription_type").agg(
        _count().alias("listens"), _seconds().alias("listen_seconds"))


def daily_listening_summary(spark: SparkSession, root: str) -> DataFrame:
    """Events, distinct listeners and seconds listened per calendar day key."""
    f = open_listens(Layers(spark, root))
    return f.groupBy("date_key").agg(
        _count().alias("listens"), _listeners().alias("listeners"), _seconds().alias("listen_seconds"))


def top_tracks_by_month(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten most-listened tracks of every month (ties to the smaller track id)."""
    layers = Layers(spark, root)
    f = open_listens(layers).filter(F.col("track_id").isNotNull())
    counts = f.groupBy(C.year_month("valid_from").alias("month"), "track_id").agg(_count().alias("listens"))
    top = _top_k(counts, "month", "listens", "track_id", k)
    names = layers.open("track_history").select(F.col("track_id").alias("_tid"), "track_name")
    return top.join(names, top["track_id"] == names["_tid"], "left").select(
        "month", F.col("rank").cast("int"), "track_id", "track_name", "listens")


def top_artists_by_country(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per listener country, the five artists with the most listening events."""
    layers = Layers(spark, root)
    e = enriched_listens(layers, country=True).filter(
        F.col("artist_id").isNotNull() & F.col("country").isNotNull())
    counts = e.groupBy("country", "artist_id").agg(_count().alias("listens"))
    top = _top_k(counts, "country", "listens", "artist_id", k)
    names = layers.open("artist_history").select(F.col("artist_id").alias("_aid"), "artist_name")
    return top.join(names, top["artist_id"] == names["_aid"], "left").select(
        "country", F.col("rank").cast("int"), "artist_id", "artist_name", "listens")


def device_mix_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Share of listening events per device type within each listener country."""
    layers = Layers(spark, root)
    f = open_listens(layers)
    u = layers.open("listener_history").select(F.col("user_id").alias("_uid"), "country")
    counts = f.join(u, f["user_id"] == u["_uid"], "left").groupBy("country", "device_type").agg(_count().alias("listens"))
    total = F.sum("listens").over(Window.partitionBy("country"))
    return counts.withColumn("share", F.col("listens") / total)


def carryable_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly split of listening events by device carry class."""
    f = open_listens(Layers(spark, root))
    g = f.groupBy(C.year_month("valid_from").alias("month")).agg(
        _count().alias("listens"),
        F.count_if(F.col("is_carryable") == "Yes").alias("carryable"),
        F.count_if(F.col("is_carryable") == "No").alias("fixed_device"),
        F.count_if(F.col("is_carryable") == "No Data Found").alias("unknown"),
    )
    return g.withColumn("carryable_share", F.col("carryable") / F.col("listens"))


def listener_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One row per listener: volume, variety, activity span and favourite genre.

    A track has one genre, so distinct tracks are counted per genre and then summed.
    """
    e = enriched_listens(Layers(spark, root), genre=True).filter(F.col("user_id").isNotNull())
    per_genre = e.groupBy("user_id", "genre").agg(
        _count().alias("n"), _seconds().alias("seconds"), F.count_distinct("track_id").alias("tracks"),
        F.min("valid_from").alias("first"), F.max("valid_from").alias("last"))
    # most events first, then the smallest genre: the minimum of (-count, genre)
    liked = F.when(F.col("genre").isNotNull(), F.struct((-F.col("n")).alias("neg"), "genre"))
    return per_genre.groupBy("user_id").agg(
        F.sum("n").alias("listens"), F.sum("seconds").alias("listen_seconds"), F.sum("tracks").alias("distinct_tracks"),
        F.min("first").alias("first_listen"), F.max("last").alias("last_listen"), F.min(liked)["genre"].alias("top_genre"))


def artist_monthly_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Distinct monthly listeners and events per artist."""
    e = enriched_listens(Layers(spark, root)).filter(F.col("artist_id").isNotNull())
    return e.groupBy("artist_id", C.year_month("valid_from").alias("month")).agg(
        _listeners().alias("listeners"), _count().alias("listens"))


def track_completion_rates(spark: SparkSession, root: str) -> DataFrame:
    """Mean ratio of listened seconds to track length, per track."""
    layers = Layers(spark, root)
    timed = _with_tracks(open_listens(layers), layers, "duration_sec").filter(
        F.col("track_id").isNotNull() & F.col("listen_duration").isNotNull() & (F.col("duration_sec") > 0))
    return timed.groupBy("track_id").agg(
        _count().alias("listens"),
        F.avg(F.col("listen_duration").cast("double") / F.col("duration_sec")).alias("mean_ratio"))


def track_skip_rates(spark: SparkSession, root: str, threshold: int = SKIP_SECONDS) -> DataFrame:
    """Share of each track's events listened for under 30 seconds."""
    f = open_listens(Layers(spark, root)).filter(
        F.col("track_id").isNotNull() & F.col("listen_duration").isNotNull())
    g = f.groupBy("track_id").agg(
        _count().alias("listens"), F.count_if(F.col("listen_duration") < threshold).alias("skips"))
    return g.withColumn("skip_rate", F.col("skips") / F.col("listens"))


def weekend_vs_weekday_listening(spark: SparkSession, root: str) -> DataFrame:
    """Listening on weekend days versus weekdays, by the calendar's weekend flag."""
    layers = Layers(spark, root)
    f = open_listens(layers)
    cal = layers.calendar_current.select(F.col("date_key").alias("_k"), "is_weekend")
    j = f.join(cal, f["date_key"] == cal["_k"], "left")
    return j.groupBy("is_weekend").agg(
        _count().alias("listens"), _listeners().alias("listeners"),
        F.avg("listen_duration").alias("mean_seconds"))


def release_era_listening(spark: SparkSession, root: str) -> DataFrame:
    """Listening per release decade and artist genre."""
    e = enriched_listens(Layers(spark, root), "release_year", genre=True)
    decade = (F.floor(F.col("release_year") / 10) * 10).cast("int")
    return e.groupBy(decade.alias("decade"), "genre").agg(
        _count().alias("listens"), _listeners().alias("listeners"))


def album_category_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Monthly listening per album category (first word of the album name)."""
    layers = Layers(spark, root)
    daily = _with_tracks(open_listens(layers), layers, "category").groupBy("date_key", "category").agg(
        _count().alias("n"), _seconds().alias("seconds"))
    days = layers.calendar_current.select("date_key", F.date_format("date", "yyyy-MM").alias("month"))
    return daily.join(days, "date_key", "left").groupBy("month", "category").agg(
        F.sum("n").alias("listens"), F.sum("seconds").alias("listen_seconds"))


def country_genre_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Listening events per listener country, one column per main genre plus 'other'."""
    e = enriched_listens(Layers(spark, root), genre=True, country=True)
    names = [g for _, g in MAIN_GENRES]
    aggs = [F.count_if(F.col("genre") == g).alias(col) for col, g in MAIN_GENRES]
    aggs.append(F.count_if(F.col("genre").isNull() | ~F.col("genre").isin(*names)).alias("other"))
    return e.groupBy("country").agg(*aggs)


def listening_cube(spark: SparkSession, root: str) -> DataFrame:
    """Totals for every grouping of country, genre and device, with a level bitmask
    (4 country, 2 genre, 1 device rolled up). Events are summed once; only the sums are copied
    for the eight groupings."""
    e = enriched_listens(Layers(spark, root), genre=True, country=True)
    cells = e.groupBy("country", "genre", "device_type").agg(_count().alias("n"), _seconds().alias("seconds"))
    return cells.cube("country", "genre", "device_type").agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("n").alias("listens"), F.sum("seconds").alias("listen_seconds"),
    ).select("country", "genre", "device_type", "level", "listens", "listen_seconds")


def listener_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Listeners active per month since the month of their first listen."""
    f = open_listens(Layers(spark, root)).filter(F.col("user_id").isNotNull())
    months = f.select("user_id", F.trunc(F.to_date("valid_from"), "month").alias("m")).distinct()
    w = Window.partitionBy("user_id")
    m = months.withColumn("cohort", F.min("m").over(w))
    m = m.withColumn("months_since", F.months_between("m", "cohort").cast("int"))
    g = m.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active_listeners"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_listeners"))).over(
        Window.partitionBy("cohort"))
    return g.select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since",
        "active_listeners", size.alias("cohort_size"))


def _report_days(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day of the reporting range (its size is fixed by the range)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))


def rolling_active_listeners(spark: SparkSession, root: str, window_days: int = 28,
                             start: dt.date = REPORT_START, end: dt.date = REPORT_END) -> DataFrame:
    """Distinct listeners active in the 28 days ending on each day, and on the day itself.

    Each listener-day covers the days up to 27 days later, cut where the listener's next
    active day takes over, so coverages never overlap; +1/-1 boundaries summed over the
    days then count covering listeners without expanding any row to 28 copies.
    """
    f = open_listens(Layers(spark, root)).filter(F.col("user_id").isNotNull())
    ud = f.select("user_id", F.to_date("valid_from").alias("d")).distinct()
    nxt = F.lead("d").over(Window.partitionBy("user_id").orderBy("d"))
    cover_end = F.least(F.date_add("d", window_days - 1), F.date_sub(nxt, 1))
    spans = ud.select("d", F.coalesce(cover_end, F.date_add("d", window_days - 1)).alias("e"))
    deltas = spans.select(F.col("d").alias("day"), F.lit(1).alias("delta"), F.lit(1).alias("active")) \
        .unionByName(spans.select(F.date_add("e", 1).alias("day"), F.lit(-1).alias("delta"),
                                  F.lit(0).alias("active")))
    days = _report_days(spark, start, end).select("day", F.lit(0).alias("delta"), F.lit(0).alias("active"))
    per_day = deltas.unionByName(days).groupBy("day").agg(
        F.sum("delta").alias("delta"), F.sum("active").alias("active_1d"))
    running = F.sum("delta").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    out = per_day.select("day", running.alias("active_28d"), "active_1d")
    return out.filter((F.col("day") >= F.lit(start)) & (F.col("day") <= F.lit(end))).select(
        "day", F.col("active_28d").cast("long"), F.col("active_1d").cast("long"))


def listen_gap_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: events, gaps, mean and longest seconds between consecutive events."""
    f = open_listens(Layers(spark, root)).filter(F.col("user_id").isNotNull())
    return sequences.gap_stats(f, "user_id", "valid_from")


def weekly_track_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per track and week (Monday start): events, the previous week's events and the change."""
    f = open_listens(Layers(spark, root)).filter(F.col("track_id").isNotNull())
    weekly = f.groupBy("track_id", F.to_date(F.date_trunc("week", "valid_from")).alias("week_start")) \
        .agg(_count().alias("listens"))
    w = Window.partitionBy("track_id").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev = F.when(prev_week == F.date_sub("week_start", 7), F.lag("listens").over(w)).otherwise(F.lit(0))
    return weekly.select("track_id", "week_start", "listens", prev.cast("long").alias("previous_listens")) \
        .withColumn("change", F.col("listens") - F.col("previous_listens"))


def listener_genre_diversity(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: events and the distinct artists and genres listened to."""
    layers = Layers(spark, root)
    heard = layers.plays().filter(F.col("user_id").isNotNull()).join(layers.track_artists(), "track_id", "left") \
        .groupBy("user_id", "artist_id").agg(_count().alias("listens"))
    return heard.join(layers.artist_genres(), "artist_id", "left").groupBy("user_id").agg(
        F.sum("listens").alias("listens"),
        F.count("artist_id").alias("distinct_artists"),
        F.count_distinct("genre").alias("distinct_genres"))


def artist_country_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per artist: distinct listeners, distinct listener countries and events."""
    e = enriched_listens(Layers(spark, root), country=True).filter(F.col("artist_id").isNotNull())
    return e.groupBy("artist_id").agg(
        _listeners().alias("listeners"), F.count_distinct("country").alias("countries"),
        _count().alias("listens"))


# ---------------------------------------------------------------- SQL statements

_OPEN_LISTENS = f"SELECT * FROM ({_M.LISTEN_HISTORY_SQL}) WHERE valid_to IS NULL"
_OPEN_TRACKS = f"SELECT * FROM ({_M.TRACK_HISTORY_SQL}) WHERE valid_to IS NULL"
_OPEN_ARTISTS = f"SELECT * FROM ({_M.ARTIST_HISTORY_SQL}) WHERE valid_to IS NULL"
_OPEN_LISTENERS = f"SELECT * FROM ({_M.LISTENER_HISTORY_SQL}) WHERE valid_to IS NULL"
_WIDE = _M.LISTEN_WIDE_CURRENT_SQL
_ENRICHED = f"""
SELECT f.*, t.artist_id, a.genre, u.country
FROM ({_OPEN_LISTENS}) f
LEFT JOIN ({_OPEN_TRACKS}) t ON f.track_id = t.track_id
LEFT JOIN ({_OPEN_ARTISTS}) a ON t.artist_id = a.artist_id
LEFT JOIN ({_OPEN_LISTENERS}) u ON f.user_id = u.user_id"""

LISTENING_BY_GENRE_AND_PLAN_SQL = f"""
SELECT genre, subscription_type, count(*) AS listens, sum(listen_duration) AS listen_seconds
FROM ({_WIDE}) GROUP BY ALL"""

DAILY_LISTENING_SUMMARY_SQL = f"""
SELECT date_key, count(*) AS listens, count(DISTINCT user_id) AS listeners,
       sum(listen_duration) AS listen_seconds
FROM ({_OPEN_LISTENS}) GROUP BY date_key"""

TOP_TRACKS_BY_MONTH_SQL = f"""
WITH c AS (SELECT strftime(valid_from AT TIME ZONE 'UTC', '%Y-%m') AS month, track_id, count(*) AS listens
           FROM ({_OPEN_LISTENS}) WHERE track_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY listens DESC, track_id) AS INTEGER) AS rank FROM c)
SELECT r.month, r.rank, r.track_id, t.track_name, r.listens
FROM r LEFT JOIN ({_OPEN_TRACKS}) t ON r.track_id = t.track_id WHERE r.rank <= 10"""

TOP_ARTISTS_BY_COUNTRY_SQL = f"""
WITH c AS (SELECT country, artist_id, count(*) AS listens FROM ({_ENRICHED})
           WHERE artist_id IS NOT NULL AND country IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY listens DESC, artist_id) AS INTEGER) AS rank FROM c)
SELECT r.country, r.rank, r.artist_id, a.artist_name, r.listens
FROM r LEFT JOIN ({_OPEN_ARTISTS}) a ON r.artist_id = a.artist_id WHERE r.rank <= 5"""

DEVICE_MIX_BY_COUNTRY_SQL = f"""
SELECT country, device_type, listens, listens / sum(listens) OVER (PARTITION BY country) AS share
FROM (SELECT country, device_type, count(*) AS listens FROM ({_WIDE}) GROUP BY ALL)"""

CARRYABLE_SHARE_BY_MONTH_SQL = f"""
SELECT strftime(valid_from AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS listens,
       count_if(is_carryable = 'Yes') AS carryable, count_if(is_carryable = 'No') AS fixed_device,
       count_if(is_carryable = 'No Data Found') AS unknown,
       count_if(is_carryable = 'Yes') / count(*) AS carryable_share
FROM ({_OPEN_LISTENS}) GROUP BY 1"""

LISTENER_PROFILES_SQL = f"""
WITH e AS (SELECT * FROM ({_ENRICHED}) WHERE user_id IS NOT NULL),
g AS (SELECT user_id, genre, count(*) AS n FROM e WHERE genre IS NOT NULL GROUP BY ALL),
t AS (SELECT user_id, genre AS top_genre FROM
      (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, genre) AS rn FROM g) WHERE rn = 1)
SELECT e.user_id, count(*) AS listens, sum(listen_duration) AS listen_seconds,
       count(DISTINCT track_id) AS distinct_tracks, min(valid_from) AS first_listen,
       max(valid_from) AS last_listen, any_value(t.top_genre) AS top_genre
FROM e LEFT JOIN t ON e.user_id = t.user_id GROUP BY e.user_id"""

ARTIST_MONTHLY_LISTENERS_SQL = f"""
SELECT artist_id, strftime(valid_from AT TIME ZONE 'UTC', '%Y-%m') AS month,
       count(DISTINCT user_id) AS listeners, count(*) AS listens
FROM ({_ENRICHED}) WHERE artist_id IS NOT NULL GROUP BY 1, 2"""

TRACK_COMPLETION_RATES_SQL = f"""
SELECT track_id, count(*) AS listens, avg(listen_duration / duration_sec) AS mean_ratio
FROM ({_WIDE}) WHERE track_id IS NOT NULL AND listen_duration IS NOT NULL AND duration_sec > 0
GROUP BY track_id"""

TRACK_SKIP_RATES_SQL = f"""
SELECT track_id, count(*) AS listens, count_if(listen_duration < 30) AS skips,
       count_if(listen_duration < 30) / count(*) AS skip_rate
FROM ({_OPEN_LISTENS}) WHERE track_id IS NOT NULL AND listen_duration IS NOT NULL GROUP BY track_id"""

WEEKEND_VS_WEEKDAY_LISTENING_SQL = f"""
SELECT c.is_weekend, count(*) AS listens, count(DISTINCT f.user_id) AS listeners,
       avg(f.listen_duration) AS mean_seconds
FROM ({_OPEN_LISTENS}) f LEFT JOIN ({_M.CALENDAR_CURRENT_SQL}) c ON f.date_key = c.date_key
GROUP BY c.is_weekend"""

RELEASE_ERA_LISTENING_SQL = f"""
SELECT CAST(floor(release_year / 10) * 10 AS INTEGER) AS decade, genre, count(*) AS listens,
       count(DISTINCT user_id) AS listeners
FROM ({_WIDE}) GROUP BY 1, 2"""

ALBUM_CATEGORY_POPULARITY_SQL = f"""
SELECT strftime(date, '%Y-%m') AS month, category, count(*) AS listens,
       sum(listen_duration) AS listen_seconds
FROM ({_WIDE}) GROUP BY 1, 2"""

COUNTRY_GENRE_MATRIX_SQL = f"""
SELECT country,
  count_if(genre = 'Pop') AS pop, count_if(genre = 'Rock') AS rock, count_if(genre = 'Jazz') AS jazz,
  count_if(genre = 'Hip-Hop') AS hip_hop, count_if(genre = 'Electronic') AS electronic,
  count_if(genre = 'Classical') AS classical, count_if(genre = 'Country') AS country_music,
  count_if(genre = 'R&B') AS r_and_b, count_if(genre = 'Folk') AS folk,
  count_if(genre = 'Metal') AS metal, count_if(genre = 'Latin') AS latin,
  count_if(genre = 'Reggae') AS reggae,
  count_if(genre IS NULL OR genre NOT IN ('Pop', 'Rock', 'Jazz', 'Hip-Hop', 'Electronic',
    'Classical', 'Country', 'R&B', 'Folk', 'Metal', 'Latin', 'Reggae')) AS other
FROM ({_WIDE}) GROUP BY country"""

LISTENING_CUBE_SQL = f"""
SELECT country, genre, device_type,
       CAST(grouping(country, genre, device_type) AS INTEGER) AS level,
       count(*) AS listens, sum(listen_duration) AS listen_seconds
FROM ({_WIDE}) GROUP BY CUBE (country, genre, device_type)"""

LISTENER_COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT user_id, date_trunc('month', valid_from AT TIME ZONE 'UTC') AS m
           FROM ({_OPEN_LISTENS}) WHERE user_id IS NOT NULL),
c AS (SELECT user_id, m, min(m) OVER (PARTITION BY user_id) AS cohort FROM m),
g AS (SELECT cohort, CAST(date_diff('month', cohort, m) AS INTEGER) AS months_since,
             count(*) AS active_listeners FROM c GROUP BY ALL)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, months_since, active_listeners,
       max(CASE WHEN months_since = 0 THEN active_listeners END) OVER (PARTITION BY cohort) AS cohort_size
FROM g"""

ROLLING_ACTIVE_LISTENERS_SQL = f"""
WITH ud AS (SELECT DISTINCT user_id, CAST(valid_from AT TIME ZONE 'UTC' AS DATE) AS d
            FROM ({_OPEN_LISTENS}) WHERE user_id IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT day,
  (SELECT count(DISTINCT user_id) FROM ud WHERE ud.d BETWEEN days.day - 27 AND days.day) AS active_28d,
  (SELECT count(DISTINCT user_id) FROM ud WHERE ud.d = days.day) AS active_1d
FROM days"""

LISTEN_GAP_STATS_SQL = f"""
WITH e AS (SELECT user_id, valid_from,
           epoch_us(valid_from) - epoch_us(lag(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from)) AS step
           FROM ({_OPEN_LISTENS}) WHERE user_id IS NOT NULL)
SELECT user_id, count(*) AS listens, count(*) - 1 AS gaps,
       CASE WHEN count(*) > 1 THEN avg(step) / 1e6 END AS mean_gap_seconds,
       CASE WHEN count(*) > 1 THEN max(step) / 1e6 END AS max_gap_seconds
FROM e GROUP BY user_id"""

WEEKLY_TRACK_TREND_SQL = f"""
WITH w AS (SELECT track_id, CAST(date_trunc('week', valid_from AT TIME ZONE 'UTC') AS DATE) AS week_start,
                  count(*) AS listens
           FROM ({_OPEN_LISTENS}) WHERE track_id IS NOT NULL GROUP BY ALL)
SELECT a.track_id, a.week_start, a.listens, coalesce(b.listens, 0) AS previous_listens,
       a.listens - coalesce(b.listens, 0) AS change
FROM w a LEFT JOIN w b ON a.track_id = b.track_id AND b.week_start = a.week_start - 7"""

LISTENER_GENRE_DIVERSITY_SQL = f"""
SELECT user_id, count(*) AS listens, count(DISTINCT artist_id) AS distinct_artists,
       count(DISTINCT genre) AS distinct_genres
FROM ({_ENRICHED}) WHERE user_id IS NOT NULL GROUP BY user_id"""

ARTIST_COUNTRY_REACH_SQL = f"""
SELECT artist_id, count(DISTINCT user_id) AS listeners, count(DISTINCT country) AS countries,
       count(*) AS listens
FROM ({_ENRICHED}) WHERE artist_id IS NOT NULL GROUP BY artist_id"""
