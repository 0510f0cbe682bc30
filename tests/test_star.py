"""The three wide tables over a few rows that are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from encore.operators import star


def day(n: int) -> dt.datetime:
    return dt.datetime(2025, 1, n)


@pytest.fixture(scope="module")
def tables(spark):
    """Track 1 moves from artist 1 to artist 2 on the 10th; artist 1 turns from Pop to Jazz on the 5th;
    listener 7 leaves the Free plan on the 8th. Event 11 is corrected from 30 to 60 seconds."""
    since = "valid_from timestamp, valid_to timestamp"
    fact = spark.createDataFrame(
        [(10, 7, 1, 20250103, 100, "Mobile", "Yes", day(3), None), (11, 7, 1, 20250112, 30, None, "No Data Found", day(12), day(13)),
         (11, 7, 1, 20250112, 60, None, "No Data Found", day(13), None), (12, 8, 2, 20250199, 5, "Desktop", "No", day(4), None),
         (13, None, None, None, None, None, "No Data Found", day(1), None)],
        f"stream_id long, user_id long, track_id long, date_key int, listen_duration int, device_type string, is_carryable string, {since}")
    tracks = spark.createDataFrame(
        [(1, "Song", 1, "An Album", 200, 2020, "An", day(2), day(10)), (1, "Song", 2, "An Album", 200, 2020, "An", day(10), None),
         (2, "Orphan", 99, None, 90, None, None, day(6), None)],
        f"track_id long, track_name string, artist_id long, album_name string, duration_sec int, release_year int, category string, {since}")
    artists = spark.createDataFrame([(1, "First", "Pop", day(1), day(5)), (1, "First", "Jazz", day(5), None), (2, "Second", "Rock", day(1), None)],
                                    f"artist_id long, artist_name string, genre string, {since}")
    calendar = spark.createDataFrame([(20250103, day(3).date()), (20250112, day(12).date())], "date_key int, date date")
    listeners = spark.createDataFrame([(7, "Ann", "GB", "Free", day(1), day(8)), (7, "Ann", "GB", "Family", day(8), None)],
                                      f"user_id long, user_name string, country string, subscription_type string, {since}")
    return fact, tracks, artists, calendar, listeners


WANTED = {
    # every event version meets every version of its track, artist and listener
    "all": [(10, 100, "First", "Jazz", "Family"), (10, 100, "First", "Jazz", "Free"), (10, 100, "First", "Pop", "Family"), (10, 100, "First", "Pop", "Free"),
            (10, 100, "Second", "Rock", "Family"), (10, 100, "Second", "Rock", "Free"),
            *((11, seconds, *artist, plan) for seconds in (30, 60) for artist in (("First", "Jazz"), ("First", "Pop"), ("Second", "Rock")) for plan in ("Family", "Free")),
            (12, 5, None, None, None), (13, None, None, None, None)],
    "current": [(10, 100, "Second", "Rock", "Family"), (11, 60, "Second", "Rock", "Family"), (12, 5, None, None, None), (13, None, None, None, None)],
    # track 2 was first known two days after event 12
    "as_of": [(10, 100, "First", "Pop", "Free"), (11, 60, "Second", "Rock", "Family"), (12, 5, None, None, None), (13, None, None, None, None)],
}


@pytest.mark.parametrize("mode", WANTED)
def test_wide_rows(tables, mode):
    rows = star.widen(*tables, mode).collect()
    assert list(rows[0].asDict()) == star.WIDE_COLUMNS
    got = [(r.stream_id, r.listen_duration, r.artist_name, r.genre, r.subscription_type) for r in rows]
    assert sorted(got, key=str) == sorted(WANTED[mode], key=str)
    names = {r.stream_id: (r.track_name, r.duration_sec, r.date, r.user_name) for r in rows}
    assert names[10] == ("Song", 200, day(3).date(), "Ann") and names[13] == (None, None, None, None)
    assert names[12] == ((None, None) if mode == "as_of" else ("Orphan", 90)) + (None, None)


@pytest.mark.parametrize("mode", WANTED)
def test_events_are_not_shuffled_for_the_calendar(spark, tables, mode):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, -1)  # as with large dimensions
    try:
        plan = star.widen(*tables, mode)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "hashpartitioning(user_id" in plan and "hashpartitioning(date_key" not in plan


def test_current_values_beside_those_of_the_time(spark, tables):
    """One row for each event, also where the dimension was first known after it; events are read and joined once."""
    wide = star.widen(*tables, "as_of_and_current")
    assert wide.columns[:len(star.WIDE_COLUMNS)] == star.WIDE_COLUMNS
    got = {r.stream_id: (r.listened_at, r.genre, r.now_genre, r.track_name, r.now_track_name, r.subscription_type, r.now_subscription_type)
           for r in wide.collect()}
    assert wide.count() == 4 and got == {
        10: (day(3), "Pop", "Rock", "Song", "Song", "Free", "Family"), 11: (day(13), "Rock", "Rock", "Song", "Song", "Family", "Family"),
        12: (day(4), None, None, None, "Orphan", None, None), 13: (day(1), None, None, None, None, None, None)}
