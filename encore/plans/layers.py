"""The music model's silver, gold and wide datasets as DataFrame -> DataFrame steps.

Silver steps clean and enrich one bronze table under named quality rules. Gold steps turn
a silver change log into history (type 2) or current state (type 1). ``Layers`` wires them
over one folder - typed feeds, or a stored star - so every report can ask for the table it
needs.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import columns as C
from encore.operators import history, quality, star
from encore.operators.quality import DROP, WARN, Rule, not_null
from encore.session import apply_settings
from encore.sources import feeds, published
from encore.sources.feeds import ARTISTS, CALENDAR, LISTENERS, LISTENS, TRACKS

# Quality rules of each silver dataset, by dataset label.
RULES: dict[str, list[Rule]] = {
    "listens": [],
    "tracks": [not_null("track_id"), not_null("track_name")],
    "artists": [not_null("artist_id"), not_null("artist_name")],
    "listeners": [not_null("user_id"), not_null("user_name")],
    "calendar": [not_null("date_key", DROP), Rule("full_date_present", "date IS NOT NULL", WARN)],
}


# ---------------------------------------------------------------- silver (row-wise)

def derive_listens(bronze: DataFrame, *carried: str) -> DataFrame:
    return bronze.select(
        "stream_id", "user_id", "track_id", "date_key", "listen_duration", "device_type",
        C.carry_class("device_type").alias("is_carryable"),
        "stream_timestamp", *carried,
    )


def derive_tracks(bronze: DataFrame, *carried: str) -> DataFrame:
    return bronze.select(
        "track_id", "track_name", "artist_id", "album_name", "duration_sec", "release_date",
        C.first_token("album_name").alias("category"),
        C.year_of("release_date").alias("release_year"),
        C.minutes_from_seconds("duration_sec").alias("duration_min"),
        "updated_at", *carried,
    )


def derive_artists(bronze: DataFrame, *carried: str) -> DataFrame:
    return bronze.select(
        "artist_id", "artist_name", "genre", C.upper_country("country").alias("country"), "updated_at", *carried,
    )


def derive_listeners(bronze: DataFrame, *carried: str) -> DataFrame:
    return bronze.select(
        "user_id", "user_name", C.upper_country("country").alias("country"), "subscription_type",
        "start_date", "end_date", "updated_at", *carried,
    )


def derive_calendar(bronze: DataFrame, *carried: str) -> DataFrame:
    return bronze.select(
        "date_key", "date", "day", "month", "year", "weekday",
        C.month_name("date").alias("month_name"),
        C.is_weekend("weekday").alias("is_weekend"),
        C.quarter_start("date").alias("start_of_quarter"), *carried,
    )


DERIVE = {
    "listens": derive_listens,
    "tracks": derive_tracks,
    "artists": derive_artists,
    "listeners": derive_listeners,
    "calendar": derive_calendar,
}


def silver(entity: str, bronze: DataFrame, *carried: str) -> DataFrame:
    """Row-wise silver step: derive, then keep rows passing every drop rule.

    Rules are evaluated on the derived rows; a warn rule keeps its failures. ``carried`` columns of
    the bronze rows come last, as they are.
    """
    return quality.apply_rules(DERIVE[entity](bronze, *carried), RULES[entity])


def with_week_number(silver_calendar: DataFrame) -> DataFrame:
    return silver_calendar.withColumn("week_of_year", C.iso_week("date"))


def with_recent_flag(silver_tracks: DataFrame) -> DataFrame:
    return silver_tracks.withColumn("is_recent", C.is_recent_release("release_date"))


# ---------------------------------------------------------------- gold (keyed)

HISTORY_ENTITIES = (LISTENS, TRACKS, ARTISTS, LISTENERS)


def gold(entity: str, silver_rows: DataFrame) -> DataFrame:
    """History (type 2) for listens, tracks, artists, listeners; current state for calendar."""
    spec = feeds.BY_NAME[entity]
    if entity == CALENDAR.name:
        return history.latest(silver_rows, spec.key, spec.sequence)
    if entity == LISTENS.name:  # the carry class follows from the device, so it need not be shuffled
        listens = history.versions(silver_rows, spec.key, spec.sequence, exclude=["is_carryable"])
        before = listens.columns.index("device_type") + 1
        return listens.select(*listens.columns[:before], C.carry_class("device_type").alias("is_carryable"), *listens.columns[before:])
    return history.versions(silver_rows, spec.key, spec.sequence)


def gold_rejects(entity: str, silver_rows: DataFrame) -> DataFrame:
    spec = feeds.BY_NAME[entity]
    return history.rejects(silver_rows, spec.key, spec.sequence)


# ---------------------------------------------------------------- wiring

class Layers:
    """Lazily built DataFrames of every layer under ``root``.

    ``root`` is either a folder of typed feeds - every layer is then derived on the fly -
    or the root of a star stored by a full or incremental refresh, whose published bronze, silver
    and gold tables are then read as they are, so reports do not recompute history.
    """

    def __init__(self, spark: SparkSession, root: str, arrived_before: dt.datetime | None = None):
        """``arrived_before`` gives the layers as they stood when only earlier arrivals were there."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.arrived_before = arrived_before
        apply_settings(spark)
        self.star = published.current(spark, self.root)

    def feed(self, entity: str) -> DataFrame:
        return feeds.read_feed(self.spark, self.root, feeds.BY_NAME[entity])

    def bronze(self, entity: str) -> DataFrame:
        if self.arrived_before:
            return self.arrivals(entity).where(F.col("arrived_at") < F.lit(self.arrived_before)).drop("arrived_at")
        if self.star:
            return self.star.read(self.spark, f"bronze/{entity}").select(*feeds.BY_NAME[entity].source_columns)
        return feeds.source_rows(self.spark, self.root, feeds.BY_NAME[entity])

    def arrivals(self, entity: str) -> DataFrame:
        """Bronze rows with the time when they arrived."""
        rows = self.star.read(self.spark, f"bronze/{entity}") if self.star else self.feed(entity)
        return rows.select(*feeds.BY_NAME[entity].source_columns, "arrived_at")

    def silver(self, entity: str) -> DataFrame:
        if self.star and not self.arrived_before:
            return self.star.read(self.spark, f"silver/{entity}").drop(*feeds.LANDING_COLUMNS)
        return silver(entity, self.bronze(entity))

    def gold(self, entity: str) -> DataFrame:
        if self.star and not self.arrived_before:
            return self.star.read(self.spark, f"gold/{entity}")
        return gold(entity, self.silver(entity))

    @cached_property
    def listen_history(self) -> DataFrame:
        return self.gold("listens")

    @cached_property
    def track_history(self) -> DataFrame:
        return self.gold("tracks")

    @cached_property
    def artist_history(self) -> DataFrame:
        return self.gold("artists")

    @cached_property
    def listener_history(self) -> DataFrame:
        return self.gold("listeners")

    @cached_property
    def calendar_current(self) -> DataFrame:
        return self.gold("calendar")

    def open(self, name: str) -> DataFrame:
        """Open versions of a history table, by attribute name."""
        return history.open_versions(getattr(self, name))

    def _current(self, entity: str, *columns: str) -> DataFrame:
        """Key and ``columns`` of the open versions, without building the history of the other columns.

        The columns are the first ones of the payload, so among changes of the same time the same one counts.
        """
        spec = feeds.BY_NAME[entity]
        if self.star and not self.arrived_before:
            return history.open_versions(self.gold(entity)).select(spec.key, *columns)
        rows = self.silver(entity).select(spec.key, *columns, spec.sequence)
        return history.latest(rows, spec.key, spec.sequence).drop(spec.sequence)

    def plays(self) -> DataFrame:
        """Listener and track of every listen, as they are now."""
        return self._current("listens", "user_id", "track_id")

    def track_artists(self) -> DataFrame:
        """The artist of every track, as it is now."""
        return self._current("tracks", "track_name", "artist_id").select("track_id", "artist_id")

    def artist_genres(self) -> DataFrame:
        """The genre of every artist, as it is now."""
        return self._current("artists", "artist_name", "genre").select("artist_id", "genre")

    def wide(self, mode: str = "all") -> DataFrame:
        return star.widen(
            self.listen_history, self.track_history, self.artist_history,
            self.calendar_current, self.listener_history, mode,
        ).withColumn("is_carryable", C.carry_class("device_type"))  # derived after the joins, which need not carry it
