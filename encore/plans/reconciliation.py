"""Where every landed row went on its way from bronze to gold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import history, quality
from encore.plans import layers as L
from encore.plans import model_tables as M
from encore.sources import feeds

COUNTS = ["bronze_rows", "dropped", "rejected", "superseded", "unchanged", "gold_rows"]


def _counted(rows: DataFrame, entity: str, **counts) -> DataFrame:
    """One row with the ``COUNTS`` of an entity that ``counts`` gives; the others are 0."""
    return rows.agg(*(counts.get(c, F.lit(0)).cast("long").alias(c) for c in COUNTS)).select(F.lit(entity).alias("entity"), *COUNTS)


def layer_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per entity, its landed rows and what became of them: dropped by a quality rule, rejected for
    want of a key or sequence, superseded by another row of the same change (for the calendar: of the
    same day), unchanged, or a row of gold.

    ``gold_rows`` counts the gold table itself. So for a stored star, the sum proves that no layer
    lost a row: bronze_rows = dropped + rejected + superseded + unchanged + gold_rows.
    """
    layers, parts, every = L.Layers(spark, root), [], F.count(F.lit(1))
    for spec in feeds.ENTITIES:
        e, silver = spec.name, layers.silver(spec.name)
        placed = F.col(spec.key).isNotNull() & F.col(spec.sequence).isNotNull()
        parts += [_counted(layers.bronze(e), e, bronze_rows=every, dropped=F.count_if(quality.dropped(L.RULES[e]))),
                  _counted(layers.gold(e), e, gold_rows=every)]
        if e == feeds.CALENDAR.name:
            days = silver.groupBy(spec.key).agg(F.count_if(placed).alias("placed"), F.count_if(~placed).alias("others"))
            parts.append(_counted(days, e, rejected=F.sum("others"), superseded=F.sum(F.greatest(F.col("placed") - 1, F.lit(0)))))
        else:
            fate = F.col("fate")
            parts += [_counted(silver, e, rejected=F.count_if(~placed)),
                      _counted(history.fates(silver, spec.key, spec.sequence), e, superseded=F.count_if(fate == history.SUPERSEDED),
                               unchanged=F.count_if(fate == history.UNCHANGED))]
    return reduce(DataFrame.unionByName, parts).groupBy("entity").agg(*(F.sum(c).alias(c) for c in COUNTS))


def _sql(entity: str, feed: str, silver: str, gold: str, key: str, change: str) -> str:
    """Counts of an entity by set arithmetic: distinct changes, less those that gold holds, are unchanged."""
    placed = f"FROM ({silver}) WHERE {key} IS NOT NULL AND {change.split(', ')[-1]} IS NOT NULL"
    return f"""
SELECT '{entity}' AS entity, (SELECT count(*) FROM {feed}) AS bronze_rows,
       (SELECT count(*) FROM {feed}) - (SELECT count(*) FROM ({silver})) AS dropped,
       (SELECT count(*) FROM ({silver})) - (SELECT count(*) {placed}) AS rejected,
       (SELECT count(*) {placed}) - (SELECT count(*) FROM (SELECT DISTINCT {change} {placed})) AS superseded,
       (SELECT count(*) FROM (SELECT DISTINCT {change} {placed})) - (SELECT count(*) FROM ({gold})) AS unchanged,
       (SELECT count(*) FROM ({gold})) AS gold_rows"""


LAYER_RECONCILIATION_SQL = " UNION ALL ".join([
    _sql("listens", "listen_feed", M.SILVER_LISTENS_SQL, M.LISTEN_HISTORY_SQL, "stream_id", "stream_id, stream_timestamp"),
    _sql("tracks", "track_feed", M.SILVER_TRACKS_SQL, M.TRACK_HISTORY_SQL, "track_id", "track_id, updated_at"),
    _sql("artists", "artist_feed", M.SILVER_ARTISTS_SQL, M.ARTIST_HISTORY_SQL, "artist_id", "artist_id, updated_at"),
    _sql("listeners", "listener_feed", M.SILVER_LISTENERS_SQL, M.LISTENER_HISTORY_SQL, "user_id", "user_id, updated_at"),
    _sql("calendar", "calendar_feed", M.SILVER_CALENDAR_SQL, M.CALENDAR_CURRENT_SQL, "date_key", "date_key, date")
    .replace("SELECT DISTINCT date_key, date ", "SELECT DISTINCT date_key "),
])
