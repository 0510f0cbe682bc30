"""Columns that CSV files add, over restarts. All files are made up for the test."""

from __future__ import annotations

import os
import tempfile

from encore.sources import evolution, feeds

ARTISTS = "artist_id,artist_name,genre,country,updated_at"
TRACKS = "a,b,c,d,e,f,g"


def _write(folder: str, name: str, *lines: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}.csv", "w", newline="") as file:
        file.write("".join(lines))


def test_any_entity_gains_columns_after_a_restart(spark):
    base = tempfile.mkdtemp(prefix="evolve-")

    def land(spec):
        evolution.land(spec, {n: evolution.lines_stream(spark, f"{base}/in/{spec.name}/{n}") for n in ("one", "two")}, f"{base}/{spec.name}")
        return evolution.read(spark, spec, f"{base}/{spec.name}"), {r.column_name: (r.files, r.rows, r.filled) for r in evolution.added_columns(spark, f"{base}/{spec.name}").collect()}

    _write(f"{base}/in/artists/one", "old", ARTISTS, "\n1,Old,Pop,us,2025-01-01 00:00:00,stray\n")
    os.makedirs(f"{base}/in/artists/two")
    rows, columns = land(feeds.ARTISTS)
    assert rows.columns == feeds.ARTISTS.source_columns and columns == {} and rows.count() == 1
    stored = {f: os.stat(f).st_mtime_ns for f in rows.inputFiles() if os.path.exists(f)}
    _write(f"{base}/in/artists/two", "new", ARTISTS, ",Label,,genre,LABEL,the rest\r\n",
           '2,New,Pop,us,2025-01-01 00:00:00,"in,die",x,y,z, \r\n', "\r\n", '3,"",Pop,us,never,"",1,2,3\r\n')
    _write(f"{base}/in/artists/one", "other", ARTISTS, ",the rest,label\n4,Other,Pop,us,2025-01-01 00:00:00,more,minor,beyond\n")
    _write(f"{base}/in/artists/one", "empty", ARTISTS, ",label\n")
    for _ in range(2):  # the second call finds nothing new
        rows, columns = land(feeds.ARTISTS)
        assert columns == {"label": (3, 3, 2), "the rest": (2, 3, 2)}
        found = {r.artist_id: (r.artist_name, r["label"], r["the rest"]) for r in rows.collect()}
        assert found == {1: ("Old", None, None), 2: ("New", "in,die", " "), 3: (None, None, None), 4: ("Other", "minor", "more")}
    assert all(os.stat(f).st_mtime_ns == at for f, at in stored.items())

    _write(f"{base}/in/tracks/one", "t", TRACKS, ",explicit\n1,T,1,A,200,2020-01-01,2025-01-01 00:00:00,yes\n")
    os.makedirs(f"{base}/in/tracks/two")
    rows, columns = land(feeds.TRACKS)
    assert columns == {"explicit": (1, 1, 1)} and rows.first().explicit == "yes"
