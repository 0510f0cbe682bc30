"""Audits of the landed feeds and of referential integrity between gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import columns as C
from encore.plans.layers import Layers
from encore.sources import feeds
from encore.sources.feeds import ENTITIES, Entity


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _sequence_time(entity: Entity):
    """The sequence column as a timestamp (calendar dates count as midnight UTC)."""
    c = F.col(entity.sequence)
    return F.to_timestamp(c) if entity.name == "calendar" else c


def feed_redelivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per entity: rows landed, distinct changes, redelivered rows and distinct keys."""
    parts = []
    for e in ENTITIES:
        rows = feeds.source_rows(spark, root, e)
        changes = rows.groupBy(*e.source_columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(changes.agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_changes"),
            F.count_distinct(e.key).alias("keys"),
        ).select(
            F.lit(e.name).alias("entity"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
            "distinct_changes",
            (F.coalesce("rows", F.lit(0)) - F.col("distinct_changes")).cast("long").alias("redelivered"),
            "keys",
        ))
    return _union(parts)


def late_change_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per entity: changes that landed after a newer change of the same key had landed.

    For every (key, arrival) the greatest sequence seen in strictly earlier arrivals comes
    from a running max over the key's arrival groups; rows below it are late.
    """
    parts = []
    for e in ENTITIES:
        rows = feeds.read_feed(spark, root, e).select(
            F.col(e.key).alias("k"), _sequence_time(e).alias("seq"), "arrived_at"
        ).filter(F.col("k").isNotNull() & F.col("seq").isNotNull())
        arrivals = rows.groupBy("k", "arrived_at").agg(F.max("seq").alias("_m"))
        earlier = Window.partitionBy("k").orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, -1)
        seen = arrivals.select("k", "arrived_at", F.max("_m").over(earlier).alias("seen_max"))
        late = rows.join(seen, ["k", "arrived_at"]).filter(F.col("seen_max") > F.col("seq"))
        behind = F.floor(C.seconds_between(F.col("seen_max"), F.col("seq")) / F.lit(86400.0))
        parts.append(late.agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.count_distinct("k").alias("late_keys"),
            F.coalesce(F.max(behind), F.lit(0)).cast("long").alias("max_days_behind"),
        ).select(F.lit(e.name).alias("entity"), "late_rows", "late_keys", "max_days_behind"))
    return _union(parts)


def feed_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per entity and feed: hours between a change's sequence time and its file's arrival."""
    parts = []
    for e in ENTITIES:
        rows = feeds.read_feed(spark, root, e).select("feed", "arrived_at", _sequence_time(e).alias("seq"))
        lag = C.hours_between(F.col("arrived_at"), F.col("seq"))
        parts.append(rows.filter(F.col("seq").isNotNull()).groupBy("feed").agg(
            F.count(F.lit(1)).alias("rows"), F.avg(lag).alias("mean_lag_hours"),
            F.max(lag).alias("max_lag_hours"), F.count_if(lag > 24).alias("over_24h"),
        ).select(F.lit(e.name).alias("entity"), "feed", "rows", "mean_lag_hours",
                 "max_lag_hours", "over_24h"))
    return _union(parts)


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """For every column of every typed feed: the table's rows and the column's NULLs."""
    parts = []
    for e in ENTITIES:
        df = feeds.read_feed(spark, root, e)
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
        entries = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
            for i, c in enumerate(df.columns)])
        parts.append(df.agg(*aggs).select(
            F.lit(e.feed_table).alias("table_name"), F.col("_rows").alias("rows"),
            F.inline(entries)).select("table_name", "column_name", "rows", "nulls"))
    return _union(parts)


def date_key_mismatch_check(spark: SparkSession, root: str) -> DataFrame:
    """Listening events whose date key is not the UTC day of their timestamp."""
    f = feeds.read_feed(spark, root, feeds.LISTENS).filter(
        F.col("stream_id").isNotNull() & F.col("date_key").isNotNull()
        & F.col("stream_timestamp").isNotNull())
    expected = C.yyyymmdd(F.to_date("stream_timestamp"))
    g = f.groupBy("stream_id", "stream_timestamp", "date_key").agg(F.count(F.lit(1)).alias("copies"))
    return g.select("stream_id", "stream_timestamp", "date_key", expected.alias("expected_key"), "copies") \
        .filter(F.col("date_key") != F.col("expected_key"))


def history_version_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per entity: how many keys have 1, 2, ... history versions."""
    layers = Layers(spark, root)
    parts = []
    for e, table in (
        (feeds.LISTENS, layers.listen_history), (feeds.TRACKS, layers.track_history),
        (feeds.ARTISTS, layers.artist_history), (feeds.LISTENERS, layers.listener_history),
    ):
        per_key = table.groupBy(e.key).agg(F.count(F.lit(1)).cast("int").alias("versions"))
        parts.append(per_key.groupBy("versions").agg(F.count(F.lit(1)).alias("keys")).select(
            F.lit(e.name).alias("entity"), "versions", "keys"))
    return _union(parts)


def _orphans(rows: DataFrame, key: str, known: DataFrame, dimension: str) -> DataFrame:
    keys = known.select(F.col(key).alias("_k")).distinct()
    missing = rows.filter(F.col(key).isNotNull()).join(keys, F.col(key) == F.col("_k"), "left_anti")
    return missing.agg(
        F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct(key).alias("orphan_keys"),
    ).select(F.lit(dimension).alias("dimension"), "orphan_rows", "orphan_keys")


def orphan_listen_report(spark: SparkSession, root: str) -> DataFrame:
    """Listen rows pointing at a track, listener or day missing from the gold dimensions."""
    layers = Layers(spark, root)
    listens = layers.silver("listens")
    return _union([
        _orphans(listens, "track_id", layers.track_history, "track"),
        _orphans(listens, "user_id", layers.listener_history, "listener"),
        _orphans(listens, "date_key", layers.calendar_current, "calendar"),
    ])


def orphan_track_artists(spark: SparkSession, root: str) -> DataFrame:
    """Current tracks whose artist is absent from the artist history."""
    layers = Layers(spark, root)
    tracks = layers.open("track_history").filter(F.col("artist_id").isNotNull())
    known = layers.artist_history.select(F.col("artist_id").alias("_a")).distinct()
    return tracks.join(known, F.col("artist_id") == F.col("_a"), "left_anti").select("track_id", "artist_id")


def calendar_gap_check(spark: SparkSession, root: str) -> DataFrame:
    """Days between the calendar's first and last day that have no date key."""
    cal = Layers(spark, root).calendar_current
    keys = cal.select("date_key", C.key_to_date("date_key").alias("d")).filter(F.col("d").isNotNull())
    bounds = keys.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("missing_day"))
    days = days.withColumn("missing_key", C.yyyymmdd("missing_day"))
    present = cal.select(F.col("date_key").alias("_k"))
    return days.join(present, F.col("missing_key") == F.col("_k"), "left_anti")


# ---------------------------------------------------------------- SQL statements

def _entity_sql(fmt: str) -> str:
    parts = []
    for e in ENTITIES:
        seq = f"CAST({e.sequence} AS TIMESTAMPTZ)" if e.name == "calendar" else e.sequence
        parts.append(fmt.format(entity=e.name, table=e.feed_table, key=e.key, seq=seq,
                                cols=", ".join(e.source_columns)))
    return " UNION ALL ".join(parts)


FEED_REDELIVERY_AUDIT_SQL = _entity_sql("""
SELECT '{entity}' AS entity, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table})) AS distinct_changes,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table})) AS redelivered,
       count(DISTINCT {key}) AS keys
FROM {table}""")

LATE_CHANGE_AUDIT_SQL = _entity_sql("""
SELECT '{entity}' AS entity, count(*) AS late_rows, count(DISTINCT k) AS late_keys,
       coalesce(max(CAST(floor((epoch_us(m) - epoch_us(seq)) / 86400e6) AS BIGINT)), 0) AS max_days_behind
FROM (SELECT r.k, r.seq,
             (SELECT max(o.seq) FROM (SELECT {key} AS k, {seq} AS seq, arrived_at FROM {table}
                                      WHERE {key} IS NOT NULL AND {seq} IS NOT NULL) o
              WHERE o.k = r.k AND o.arrived_at < r.arrived_at) AS m
      FROM (SELECT {key} AS k, {seq} AS seq, arrived_at FROM {table}
            WHERE {key} IS NOT NULL AND {seq} IS NOT NULL) r) x
WHERE m > seq""")

FEED_ARRIVAL_LAG_SQL = _entity_sql("""
SELECT '{entity}' AS entity, feed, count(*) AS rows,
       avg((epoch_us(arrived_at) - epoch_us({seq})) / 3600e6) AS mean_lag_hours,
       max((epoch_us(arrived_at) - epoch_us({seq})) / 3600e6) AS max_lag_hours,
       count_if((epoch_us(arrived_at) - epoch_us({seq})) / 3600e6 > 24) AS over_24h
FROM {table} WHERE {seq} IS NOT NULL GROUP BY feed""")

DATE_KEY_MISMATCH_CHECK_SQL = """
SELECT stream_id, stream_timestamp, date_key,
       CAST(strftime(stream_timestamp AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) AS expected_key,
       count(*) AS copies
FROM listen_feed
WHERE stream_id IS NOT NULL AND date_key IS NOT NULL AND stream_timestamp IS NOT NULL
GROUP BY ALL HAVING date_key <> expected_key"""


def _keys_sql(history_sql: str, key: str) -> str:
    return f"SELECT DISTINCT {key} FROM ({history_sql})"


def _version_counts_sql() -> str:
    from encore.plans import model_tables as M

    parts = []
    for entity, sql, key in (
        ("listens", M.LISTEN_HISTORY_SQL, "stream_id"), ("tracks", M.TRACK_HISTORY_SQL, "track_id"),
        ("artists", M.ARTIST_HISTORY_SQL, "artist_id"), ("listeners", M.LISTENER_HISTORY_SQL, "user_id"),
    ):
        parts.append(f"""
SELECT '{entity}' AS entity, versions, count(*) AS keys
FROM (SELECT {key}, CAST(count(*) AS INTEGER) AS versions FROM ({sql}) GROUP BY {key}) GROUP BY versions""")
    return " UNION ALL ".join(parts)


HISTORY_VERSION_COUNTS_SQL = _version_counts_sql()


def _orphan_sql() -> str:
    from encore.plans import model_tables as M

    parts = []
    for dim, col, sql in (
        ("track", "track_id", M.TRACK_HISTORY_SQL), ("listener", "user_id", M.LISTENER_HISTORY_SQL),
        ("calendar", "date_key", M.CALENDAR_CURRENT_SQL),
    ):
        parts.append(f"""
SELECT '{dim}' AS dimension, count(*) AS orphan_rows, count(DISTINCT {col}) AS orphan_keys
FROM listen_feed WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {col} FROM ({sql}))""")
    return " UNION ALL ".join(parts)


ORPHAN_LISTEN_REPORT_SQL = _orphan_sql()


def _orphan_tracks_sql() -> str:
    from encore.plans import model_tables as M

    return f"""
SELECT track_id, artist_id FROM ({M.TRACK_HISTORY_SQL})
WHERE valid_to IS NULL AND artist_id IS NOT NULL
  AND artist_id NOT IN (SELECT artist_id FROM ({M.ARTIST_HISTORY_SQL}))"""


ORPHAN_TRACK_ARTISTS_SQL = _orphan_tracks_sql()


def _gap_sql() -> str:
    from encore.plans import model_tables as M

    return f"""
WITH c AS (SELECT date_key, try_strptime(lpad(CAST(date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS d
           FROM ({M.CALENDAR_CURRENT_SQL})),
b AS (SELECT min(d) AS lo, max(d) AS hi FROM c WHERE d IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS missing_day FROM b
         WHERE lo IS NOT NULL)
SELECT missing_day, CAST(strftime(missing_day, '%Y%m%d') AS INTEGER) AS missing_key FROM days
WHERE CAST(strftime(missing_day, '%Y%m%d') AS INTEGER) NOT IN (SELECT date_key FROM c)"""


CALENDAR_GAP_CHECK_SQL = _gap_sql()


def _null_profile_sql() -> str:
    parts = []
    for e in ENTITIES:
        for c in e.source_columns + list(feeds.LANDING_COLUMNS):
            parts.append(
                f"SELECT '{e.feed_table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                f"count(*) - count({c}) AS nulls FROM {e.feed_table}")
    return " UNION ALL ".join(parts)


COLUMN_NULL_PROFILE_SQL = _null_profile_sql()
