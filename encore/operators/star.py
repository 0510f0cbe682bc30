"""Joining a fact to its dimensions ("widening") in four flavours.

* ``all``     - every fact version to every dimension version with an equal key, no
                validity filter (the original one-big-table semantics; rows multiply).
* ``current`` - open fact versions to open dimension versions: one row per fact key,
                safe to sum.
* ``as_of``   - open fact versions to the dimension versions valid at the fact's event
                time (its ``valid_from``): historical context, one row per fact key.
* ``as_of_and_current`` - the same rows with the event time as ``listened_at`` and the current
                value of each dimension column next to it, as ``now_<column>``. The fact is joined
                once, as each dimension version brings its key's current one.

Join strategy: the calendar has one row a day, whatever the number of listens, so it is broadcast;
an adaptive join would find out how small it is only after shuffling the fact. Other dimensions are
broadcast only when their measured size is under ``spark.sql.autoBroadcastJoinThreshold``, and
otherwise sort-merge joined with adaptive skew splitting of the fact side (one track holds a tenth of
all listens). Listeners are joined first, as each shuffle carries the columns of the joins before it
and theirs are the shortest.

In ``all`` and ``current`` mode the track and artist dimensions are joined to each other
first (a dimension-sized join), so the fact is shuffled once for the track key instead of
twice; left joins associate here because the artist predicate rejects NULL track rows. In
``as_of`` mode they are joined first too, as periods in which neither changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.history import open_versions

FACT_COLUMNS = [
    "stream_id", "user_id", "track_id", "date_key", "listen_duration", "device_type", "is_carryable",
]
WIDE_COLUMNS = FACT_COLUMNS + [
    "artist_name", "genre",
    "track_name", "duration_sec", "album_name", "release_year", "category",
    "date",
    "user_name", "country", "subscription_type",
]


def _track_side(tracks: DataFrame, with_validity: bool = False) -> DataFrame:
    cols = [
        F.col("track_id").alias("_t_id"), F.col("artist_id").alias("_t_artist"),
        "track_name", "duration_sec", "album_name", "release_year", "category",
    ]
    if with_validity:
        cols += [F.col("valid_from").alias("_t_from"), F.col("valid_to").alias("_t_to")]
    return tracks.select(*cols)


def _artist_side(artists: DataFrame, with_validity: bool = False) -> DataFrame:
    cols = [F.col("artist_id").alias("_a_id"), "artist_name", "genre"]
    if with_validity:
        cols += [F.col("valid_from").alias("_a_from"), F.col("valid_to").alias("_a_to")]
    return artists.select(*cols)


def _calendar_side(calendar: DataFrame) -> DataFrame:
    return F.broadcast(calendar.select(F.col("date_key").alias("_c_key"), "date"))


def _listener_side(listeners: DataFrame, with_validity: bool = False) -> DataFrame:
    cols = [F.col("user_id").alias("_u_id"), "user_name", "country", "subscription_type"]
    if with_validity:
        cols += [F.col("valid_from").alias("_u_from"), F.col("valid_to").alias("_u_to")]
    return listeners.select(*cols)


def _valid(t, start: str, end: str):
    return (F.col(start).isNull() | (F.col(start) <= t)) & (F.col(end).isNull() | (t < F.col(end)))


def track_artist(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Track rows left-joined to artist rows on artist_id (dimension-sized join)."""
    t = _track_side(tracks)
    a = _artist_side(artists)
    return t.join(a, t["_t_artist"] == a["_a_id"], "left")


def _track_artist_periods(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Track versions split where their artist changes, valid from ``_from`` to ``_to`` (dimension-sized join).

    An artist's versions follow each other without gaps, so only the time before the first has none.
    """
    t = _track_side(tracks, with_validity=True)
    a = _artist_side(artists, with_validity=True)
    unknown = a.groupBy("_a_id").agg(F.min("_a_from").alias("_a_to"))
    a = a.unionByName(unknown, allowMissingColumns=True)
    meets = (F.col("_a_from").isNull() | F.col("_t_to").isNull() | (F.col("_a_from") < F.col("_t_to"))) & (
        F.col("_a_to").isNull() | (F.col("_t_from") < F.col("_a_to")))
    return t.join(a, (t["_t_artist"] == a["_a_id"]) & meets, "left").withColumns(
        {"_from": F.greatest("_t_from", "_a_from"), "_to": F.least("_t_to", "_a_to")})


def widen(
    fact: DataFrame,
    tracks: DataFrame,
    artists: DataFrame,
    calendar: DataFrame,
    listeners: DataFrame,
    mode: str = "all",
) -> DataFrame:
    """The wide listening table (``WIDE_COLUMNS``) in the given mode."""
    if mode in ("as_of", "as_of_and_current"):
        return _widen_as_of(fact, tracks, artists, calendar, listeners, with_current=mode != "as_of")
    if mode == "current":
        fact, tracks, artists, listeners = (
            open_versions(fact), open_versions(tracks), open_versions(artists), open_versions(listeners),
        )
    elif mode != "all":
        raise ValueError(f"unknown mode {mode!r}")
    ta = track_artist(tracks, artists)
    f = fact.select(*FACT_COLUMNS)
    u = _listener_side(listeners)
    j = f.join(u, f["user_id"] == u["_u_id"], "left")
    j = j.join(ta, j["track_id"] == ta["_t_id"], "left")
    c = _calendar_side(calendar)
    j = j.join(c, j["date_key"] == c["_c_key"], "left")
    return j.select(*WIDE_COLUMNS)


def _beside_current(periods: DataFrame, current: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Periods of each key, and the time before its first one, with the key's current values as ``now_<column>``."""
    before = periods.groupBy(key).agg(F.min(start).alias(end))
    now = current.select(F.col(key).alias("_now_key"), *(F.col(c).alias(f"now_{c}") for c in current.columns if c in WIDE_COLUMNS))
    every = periods.unionByName(before, allowMissingColumns=True)
    return every.join(now, every[key] == now["_now_key"], "left").drop("_now_key")


def _widen_as_of(fact, tracks, artists, calendar, listeners, with_current: bool = False) -> DataFrame:
    f = open_versions(fact).select(*FACT_COLUMNS, F.col("valid_from").alias("_t"))
    u = _listener_side(listeners, with_validity=True)
    ta = _track_artist_periods(tracks, artists)
    if with_current:
        u = _beside_current(u, _listener_side(open_versions(listeners)), "_u_id", "_u_from", "_u_to")
        ta = _beside_current(ta, track_artist(open_versions(tracks), open_versions(artists)), "_t_id", "_from", "_to")
    j = f.join(u, (f["user_id"] == u["_u_id"]) & _valid(f["_t"], "_u_from", "_u_to"), "left").drop("_u_id", "_u_from", "_u_to")
    j = j.join(ta, (j["track_id"] == ta["_t_id"]) & _valid(j["_t"], "_from", "_to"), "left")
    c = _calendar_side(calendar)
    j = j.join(c, j["date_key"] == c["_c_key"], "left")
    now = [F.col("_t").alias("listened_at"), *(c for c in j.columns if c.startswith("now_"))] if with_current else []
    return j.select(*WIDE_COLUMNS, *now)
