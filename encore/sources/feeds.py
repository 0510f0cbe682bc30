"""The five music entities, their change feeds and how each is keyed and sequenced.

Typed feeds are Parquet tables ``<root>/<table>.parquet`` holding the source columns of
each entity plus three landing columns (``feed``, ``file_name``, ``arrived_at``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from encore.session import apply_settings

LANDING_COLUMNS = ("feed", "file_name", "arrived_at")

_TYPES = {
    "BIGINT": T.LongType,
    "INT": T.IntegerType,
    "STRING": T.StringType,
    "DATE": T.DateType,
    "TIMESTAMP": T.TimestampType,
}


@dataclass(frozen=True)
class Entity:
    """One entity of the music model."""

    name: str  # entity label used in reports ('listens', 'tracks', ...)
    feed_table: str  # typed feed table name
    key: str
    sequence: str
    source_ddl: str  # column order and types of the CSV source, bound by position

    @property
    def source_fields(self) -> list[tuple[str, str]]:
        """(name, SQL type) of each source column, in source order."""
        out = []
        for part in self.source_ddl.split(","):
            name, sql_type = part.split()
            out.append((name, sql_type))
        return out

    @property
    def source_schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, _TYPES[t](), True) for n, t in self.source_fields])

    @property
    def source_columns(self) -> list[str]:
        return [n for n, _ in self.source_fields]


LISTENS = Entity(
    "listens",
    "listen_feed",
    "stream_id",
    "stream_timestamp",
    "stream_id BIGINT, user_id INT, track_id INT, date_key INT, listen_duration INT, "
    "device_type STRING, stream_timestamp TIMESTAMP",
)
TRACKS = Entity(
    "tracks",
    "track_feed",
    "track_id",
    "updated_at",
    "track_id INT, track_name STRING, artist_id INT, album_name STRING, duration_sec INT, "
    "release_date DATE, updated_at TIMESTAMP",
)
ARTISTS = Entity(
    "artists",
    "artist_feed",
    "artist_id",
    "updated_at",
    "artist_id INT, artist_name STRING, genre STRING, country STRING, updated_at TIMESTAMP",
)
LISTENERS = Entity(
    "listeners",
    "listener_feed",
    "user_id",
    "updated_at",
    "user_id INT, user_name STRING, country STRING, subscription_type STRING, "
    "start_date DATE, end_date DATE, updated_at TIMESTAMP",
)
CALENDAR = Entity(
    "calendar",
    "calendar_feed",
    "date_key",
    "date",
    "date_key INT, date DATE, day INT, month INT, year INT, weekday STRING",
)

ENTITIES = (LISTENS, TRACKS, ARTISTS, LISTENERS, CALENDAR)
BY_NAME = {e.name: e for e in ENTITIES}


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Batch read of one Parquet table under ``root``.

    Every job reads its feeds through here, so this is where the session is put on the
    library's settings (UTC above all: days, months and hours are UTC calendar units).
    """
    apply_settings(spark)
    return spark.read.parquet(table_path(root, table))


def read_feed(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    """All rows of an entity's typed feed, both sources, landing columns included."""
    return read_table(spark, root, entity.feed_table)


def source_rows(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    """An entity's feed rows as bronze holds them: source columns only, both feeds."""
    return read_feed(spark, root, entity).select(*entity.source_columns)
