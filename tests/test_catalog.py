"""Layer-qualified, case-insensitive SQL over a stored star, and the quarantine table."""

from __future__ import annotations

import tempfile

import pytest

from encore.plans import layer_sql
from encore.sources import catalog


def test_tables_of_others_are_kept(spark):
    folder = tempfile.mkdtemp(prefix="others-")
    spark.sql(f"CREATE DATABASE others LOCATION '{folder}'")
    spark.sql("CREATE TABLE others.tracks USING parquet AS SELECT 1 AS track_id")
    with pytest.raises(ValueError, match="others.tracks"):
        catalog._drop_own(spark, "others.tracks")
    assert spark.table("others.tracks").count() == 1
