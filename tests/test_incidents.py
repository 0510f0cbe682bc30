"""Quality incidents over made-up rule counts, worked out by hand."""

from __future__ import annotations

import datetime as dt

from encore.plans import incidents


def test_incidents_open_close_and_are_recorded_once(spark, tmp_path):
    def counts(*rows):
        return spark.createDataFrame([("tracks", rule, dt.datetime(2025, 1, day, 12), passed, failed) for rule, day, passed, failed in rows],
                                     "dataset string, rule string, batch_at timestamp, passed long, failed long")

    def days(found):
        return sorted(((r.rule, r.opened_on.day, r.closed_on and r.closed_on.day, round(r.peak_share, 4)) for r in found.collect()), key=str)

    rows = [("a", 1, 95, 5), ("a", 3, 0, 5), ("a", 10, 100, 0), ("b", 2, 9, 1), ("c", 1, 0, 0)]
    # with a window of 5 days: a is at exactly 5% on day 1, above it on days 3 to 7, and has no rows on days 8 and 9
    first = incidents.incidents(counts(*rows), days=5)
    assert days(first) == [("a", 3, 8, 1.0), ("b", 2, 7, 0.1)]
    table = str(tmp_path / "alerts")
    assert days(incidents.record(spark, first, table)) == days(first)
    later = incidents.incidents(counts(*rows, ("b", 12, 1, 1)), days=5)
    for _ in range(2):
        assert days(incidents.record(spark, later, table)) == [("a", 3, 8, 1.0), ("b", 12, None, 0.5), ("b", 2, 7, 0.1)]
    assert spark.read.parquet(table).count() == 3
