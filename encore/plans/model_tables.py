"""The model's own tables as queries over a folder of typed feeds: silver, gold, wide.

Every function takes ``(spark, root)`` where ``root`` holds the feed tables, and returns a
DataFrame. The ``*_SQL`` constants restate the same results in plain SQL over the feed
tables (DuckDB dialect); the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import history, quality
from encore.plans.layers import RULES, Layers, with_recent_flag, with_week_number
from encore.sources import feeds


# ---------------------------------------------------------------- silver

def clean_listens(spark: SparkSession, root: str) -> DataFrame:
    """Silver listens: every landed event with its device carry class; no row dropped."""
    return Layers(spark, root).silver("listens")


def clean_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Silver tracks: drop rows without id or name; add category, release year, minutes."""
    return Layers(spark, root).silver("tracks")


def clean_artists(spark: SparkSession, root: str) -> DataFrame:
    """Silver artists: drop rows without id or name; upper-case the country."""
    return Layers(spark, root).silver("artists")


def clean_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Silver listeners: drop rows without id or name; upper-case the country."""
    return Layers(spark, root).silver("listeners")


def clean_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Silver calendar: drop days without key, keep (and count) days without date, add
    month name, weekend flag and quarter start."""
    return Layers(spark, root).silver("calendar")


def calendar_week_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Silver calendar plus the ISO week number of each date."""
    return with_week_number(Layers(spark, root).silver("calendar"))


def track_recent_flags(spark: SparkSession, root: str) -> DataFrame:
    """Silver tracks plus a flag for releases from 2020 on."""
    return with_recent_flag(Layers(spark, root).silver("tracks"))


def expectation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per silver dataset and rule: passed and failed input rows, with the rule's action."""
    layers = Layers(spark, root)
    parts = []
    for entity in ("tracks", "artists", "listeners", "calendar"):
        derived = layers.bronze(entity)
        parts.append(quality.report(derived, RULES[entity], entity))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def change_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows that cannot enter history (NULL key, else NULL sequence), per entity."""
    layers = Layers(spark, root)
    parts = []
    for spec in feeds.ENTITIES:
        rej = history.rejects(layers.silver(spec.name), spec.key, spec.sequence)
        parts.append(rej.groupBy("reason").count().select(
            F.lit(spec.name).alias("entity"), "reason", F.col("count").alias("rejected")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tracks_sorted_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Bronze track rows in ascending track id order, NULL ids first (a global range sort)."""
    return Layers(spark, root).bronze("tracks").orderBy(F.col("track_id").asc_nulls_first())


# ---------------------------------------------------------------- gold

def listen_history(spark: SparkSession, root: str) -> DataFrame:
    """Gold listen fact: type 2 history keyed by stream_id, sequenced by stream_timestamp."""
    return Layers(spark, root).listen_history


def track_history(spark: SparkSession, root: str) -> DataFrame:
    """Gold track dimension: type 2 history keyed by track_id, sequenced by updated_at."""
    return Layers(spark, root).track_history


def artist_history(spark: SparkSession, root: str) -> DataFrame:
    """Gold artist dimension: type 2 history keyed by artist_id, sequenced by updated_at."""
    return Layers(spark, root).artist_history


def listener_history(spark: SparkSession, root: str) -> DataFrame:
    """Gold listener dimension: type 2 history keyed by user_id, sequenced by updated_at."""
    return Layers(spark, root).listener_history


def calendar_current(spark: SparkSession, root: str) -> DataFrame:
    """Gold calendar: type 1, the latest row (by date) per date key."""
    return Layers(spark, root).calendar_current


# ---------------------------------------------------------------- wide

def listen_wide_all_versions(spark: SparkSession, root: str) -> DataFrame:
    """The one big table: every fact version joined to every dimension version."""
    return Layers(spark, root).wide("all")


def listen_wide_current(spark: SparkSession, root: str) -> DataFrame:
    """One row per listening event joined to the current version of each dimension."""
    return Layers(spark, root).wide("current")


def listen_wide_as_of(spark: SparkSession, root: str) -> DataFrame:
    """One row per listening event joined to the dimension versions valid at its time."""
    return Layers(spark, root).wide("as_of")


# ---------------------------------------------------------------- SQL statements

CARRY_CLASS_SQL = (
    "CASE WHEN device_type = 'Desktop' THEN 'No' "
    "WHEN device_type IN ('Mobile', 'Smart Speaker') THEN 'Yes' ELSE 'No Data Found' END"
)

SILVER_LISTENS_SQL = f"""
SELECT stream_id, user_id, track_id, date_key, listen_duration, device_type,
       {CARRY_CLASS_SQL} AS is_carryable, stream_timestamp
FROM listen_feed"""

SILVER_TRACKS_SQL = """
SELECT track_id, track_name, artist_id, album_name, duration_sec, release_date,
       split_part(album_name, ' ', 1) AS category,
       CAST(year(release_date) AS INTEGER) AS release_year,
       round(duration_sec / 60.0, 2) AS duration_min,
       updated_at
FROM track_feed WHERE track_id IS NOT NULL AND track_name IS NOT NULL"""

SILVER_ARTISTS_SQL = """
SELECT artist_id, artist_name, genre, upper(country) AS country, updated_at
FROM artist_feed WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL"""

SILVER_LISTENERS_SQL = """
SELECT user_id, user_name, upper(country) AS country, subscription_type, start_date, end_date,
       updated_at
FROM listener_feed WHERE user_id IS NOT NULL AND user_name IS NOT NULL"""

SILVER_CALENDAR_SQL = """
SELECT date_key, date, day, month, year, weekday,
       monthname(date) AS month_name,
       weekday IN ('Saturday', 'Sunday') AS is_weekend,
       CAST(date_trunc('quarter', date) AS DATE) AS start_of_quarter
FROM calendar_feed WHERE date_key IS NOT NULL"""

CALENDAR_WEEK_NUMBERS_SQL = f"""
SELECT *, CAST(weekofyear(date) AS INTEGER) AS week_of_year FROM ({SILVER_CALENDAR_SQL})"""

TRACK_RECENT_FLAGS_SQL = f"""
SELECT *, coalesce(year(release_date) >= 2020, false) AS is_recent FROM ({SILVER_TRACKS_SQL})"""


def _history_sql(silver_sql: str, key: str, seq: str, payload: list[str]) -> str:
    """Type 2 history of a silver change log, in SQL."""
    order_payload = ", ".join(f"{p} DESC NULLS LAST" for p in payload)
    same = " AND ".join(f"{p} IS NOT DISTINCT FROM prev_{p}" for p in payload)
    lags = ", ".join(f"lag({p}) OVER w AS prev_{p}" for p in payload)
    cols = ", ".join(payload)
    return f"""
WITH s AS (SELECT * FROM ({silver_sql}) WHERE {key} IS NOT NULL AND {seq} IS NOT NULL),
t AS (SELECT *, row_number() OVER (PARTITION BY {key}, {seq} ORDER BY {order_payload}) AS rn FROM s),
u AS (SELECT *, row_number() OVER w AS pos, {lags} FROM t WHERE rn = 1
      WINDOW w AS (PARTITION BY {key} ORDER BY {seq})),
v AS (SELECT * FROM u WHERE pos = 1 OR NOT ({same}))
SELECT {key}, {cols}, {seq} AS valid_from,
       lead({seq}) OVER (PARTITION BY {key} ORDER BY {seq}) AS valid_to
FROM v"""


LISTEN_HISTORY_SQL = _history_sql(
    SILVER_LISTENS_SQL, "stream_id", "stream_timestamp",
    ["user_id", "track_id", "date_key", "listen_duration", "device_type", "is_carryable"],
)
TRACK_HISTORY_SQL = _history_sql(
    SILVER_TRACKS_SQL, "track_id", "updated_at",
    ["track_name", "artist_id", "album_name", "duration_sec", "release_date", "category",
     "release_year", "duration_min"],
)
ARTIST_HISTORY_SQL = _history_sql(
    SILVER_ARTISTS_SQL, "artist_id", "updated_at", ["artist_name", "genre", "country"],
)
LISTENER_HISTORY_SQL = _history_sql(
    SILVER_LISTENERS_SQL, "user_id", "updated_at",
    ["user_name", "country", "subscription_type", "start_date", "end_date"],
)
CALENDAR_CURRENT_SQL = f"""
SELECT date_key, date, day, month, year, weekday, month_name, is_weekend, start_of_quarter
FROM (SELECT *, row_number() OVER (PARTITION BY date_key ORDER BY date DESC,
        day DESC NULLS LAST, month DESC NULLS LAST, year DESC NULLS LAST,
        weekday DESC NULLS LAST, month_name DESC NULLS LAST, is_weekend DESC NULLS LAST,
        start_of_quarter DESC NULLS LAST) AS rn
      FROM ({SILVER_CALENDAR_SQL}) WHERE date IS NOT NULL)
WHERE rn = 1"""


def _wide_sql(fact: str, track: str, artist: str, listener: str) -> str:
    return f"""
SELECT f.stream_id, f.user_id, f.track_id, f.date_key, f.listen_duration, f.device_type,
       f.is_carryable, a.artist_name, a.genre, t.track_name, t.duration_sec, t.album_name,
       t.release_year, t.category, c.date, u.user_name, u.country, u.subscription_type
FROM ({fact}) f
LEFT JOIN ({track}) t ON f.track_id = t.track_id
LEFT JOIN ({artist}) a ON t.artist_id = a.artist_id
LEFT JOIN ({CALENDAR_CURRENT_SQL}) c ON f.date_key = c.date_key
LEFT JOIN ({listener}) u ON f.user_id = u.user_id"""


def _open(sql: str) -> str:
    return f"SELECT * FROM ({sql}) WHERE valid_to IS NULL"


LISTEN_WIDE_ALL_VERSIONS_SQL = _wide_sql(
    LISTEN_HISTORY_SQL, TRACK_HISTORY_SQL, ARTIST_HISTORY_SQL, LISTENER_HISTORY_SQL)
LISTEN_WIDE_CURRENT_SQL = _wide_sql(
    _open(LISTEN_HISTORY_SQL), _open(TRACK_HISTORY_SQL), _open(ARTIST_HISTORY_SQL),
    _open(LISTENER_HISTORY_SQL))
LISTEN_WIDE_AS_OF_SQL = f"""
SELECT f.stream_id, f.user_id, f.track_id, f.date_key, f.listen_duration, f.device_type,
       f.is_carryable, a.artist_name, a.genre, t.track_name, t.duration_sec, t.album_name,
       t.release_year, t.category, c.date, u.user_name, u.country, u.subscription_type
FROM ({_open(LISTEN_HISTORY_SQL)}) f
LEFT JOIN ({TRACK_HISTORY_SQL}) t ON f.track_id = t.track_id
     AND t.valid_from <= f.valid_from AND (t.valid_to IS NULL OR f.valid_from < t.valid_to)
LEFT JOIN ({ARTIST_HISTORY_SQL}) a ON t.artist_id = a.artist_id
     AND a.valid_from <= f.valid_from AND (a.valid_to IS NULL OR f.valid_from < a.valid_to)
LEFT JOIN ({CALENDAR_CURRENT_SQL}) c ON f.date_key = c.date_key
LEFT JOIN ({LISTENER_HISTORY_SQL}) u ON f.user_id = u.user_id
     AND u.valid_from <= f.valid_from AND (u.valid_to IS NULL OR f.valid_from < u.valid_to)"""

EXPECTATION_REPORT_SQL = """
SELECT 'tracks' AS dataset, 'track_id_not_null' AS rule, 'drop' AS action,
       count(track_id) AS passed, count(*) - count(track_id) AS failed FROM track_feed
UNION ALL SELECT 'tracks', 'track_name_not_null', 'drop', count(track_name), count(*) - count(track_name) FROM track_feed
UNION ALL SELECT 'artists', 'artist_id_not_null', 'drop', count(artist_id), count(*) - count(artist_id) FROM artist_feed
UNION ALL SELECT 'artists', 'artist_name_not_null', 'drop', count(artist_name), count(*) - count(artist_name) FROM artist_feed
UNION ALL SELECT 'listeners', 'user_id_not_null', 'drop', count(user_id), count(*) - count(user_id) FROM listener_feed
UNION ALL SELECT 'listeners', 'user_name_not_null', 'drop', count(user_name), count(*) - count(user_name) FROM listener_feed
UNION ALL SELECT 'calendar', 'date_key_not_null', 'drop', count(date_key), count(*) - count(date_key) FROM calendar_feed
UNION ALL SELECT 'calendar', 'full_date_present', 'warn', count(date), count(*) - count(date) FROM calendar_feed"""


def _rejects_sql(entity: str, silver_sql: str, key: str, seq: str) -> str:
    return f"""
SELECT '{entity}' AS entity,
       CASE WHEN {key} IS NULL THEN 'null_key' ELSE 'null_sequence' END AS reason,
       count(*) AS rejected
FROM ({silver_sql}) WHERE {key} IS NULL OR {seq} IS NULL GROUP BY 2"""


CHANGE_REJECTS_SQL = " UNION ALL ".join([
    _rejects_sql("listens", SILVER_LISTENS_SQL, "stream_id", "stream_timestamp"),
    _rejects_sql("tracks", SILVER_TRACKS_SQL, "track_id", "updated_at"),
    _rejects_sql("artists", SILVER_ARTISTS_SQL, "artist_id", "updated_at"),
    _rejects_sql("listeners", SILVER_LISTENERS_SQL, "user_id", "updated_at"),
    _rejects_sql("calendar", SILVER_CALENDAR_SQL, "date_key", "date"),
])

TRACKS_SORTED_BY_ID_SQL = """
SELECT track_id, track_name, artist_id, album_name, duration_sec, release_date, updated_at
FROM track_feed ORDER BY track_id NULLS FIRST"""
