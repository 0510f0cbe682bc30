"""Edge values of the column derivations and quality rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from encore.functions import columns as C
from encore.operators import quality


def _one(spark, value, ddl, fn):
    return spark.createDataFrame([(value,)], ddl).select(fn(F.col("x")).alias("y")).first().y


def test_upper_country(spark):
    assert _one(spark, "us", "x string", C.upper_country) == "US"
    assert _one(spark, " de", "x string", C.upper_country) == " DE"
    assert _one(spark, "éus", "x string", C.upper_country) == "ÉUS"
    assert _one(spark, "straße", "x string", C.upper_country) == "STRASSE"
    assert _one(spark, None, "x string", C.upper_country) is None


def test_first_token(spark):
    for value, want in [("Live at Home", "Live"), ("Solo", "Solo"), (" Lead", ""), ("", ""), (None, None)]:
        assert _one(spark, value, "x string", C.first_token) == want


def test_minutes(spark):
    for value, want in [(200, 3.33), (100, 1.67), (0, 0.0), (None, None)]:
        assert _one(spark, value, "x int", C.minutes_from_seconds) == want


def test_recent_release(spark):
    for value, want in [(dt.date(2019, 12, 31), False), (dt.date(2020, 1, 1), True), (None, False)]:
        assert _one(spark, value, "x date", C.is_recent_release) is want


def test_calendar_derivations(spark):
    assert _one(spark, dt.date(2024, 9, 1), "x date", C.month_name) == "September"
    assert _one(spark, dt.date(2024, 5, 5), "x date", C.quarter_start) == dt.date(2024, 4, 1)
    assert _one(spark, dt.date(2021, 1, 1), "x date", C.iso_week) == 53
    assert _one(spark, dt.date(2024, 12, 30), "x date", C.iso_week) == 1
    for value, want in [("Sunday", True), ("Saturday", True), ("sunday", False), ("Sun", False), (None, None)]:
        assert _one(spark, value, "x string", C.is_weekend) is want


def test_carry_class(spark):
    cases = [("Desktop", "No"), ("Mobile", "Yes"), ("Smart Speaker", "Yes"), ("mobile", "No Data Found"),
             (" Desktop", "No Data Found"), ("Tablet", "No Data Found"), (None, "No Data Found")]
    for value, want in cases:
        assert _one(spark, value, "x string", C.carry_class) == want


def test_email_pattern(spark):
    # addresses made up for the test
    good = ["a.b+c@example.com", "a@b..com", "someone@example.org\n", "UP@EXAMPLE.COM"]
    bad = ["a@b.c", "a b@example.com", "é@example.com", "someone@example.org\r\n", "", None,
           " someone@example.org", "someone@example"]
    for value in good:
        assert _one(spark, value, "x string", C.is_valid_email) is True, value
    for value in bad:
        assert _one(spark, value, "x string", C.is_valid_email) is False, value


def test_rules_count_before_drop_and_null_predicate_fails(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (3, None), (4, " ")], "k int, v string")
    rules = [quality.not_null("k"), quality.not_null("v"), quality.Rule("k_small", "k < 2", quality.WARN)]
    kept, obs = quality.enforce(df, rules)
    assert sorted(r.k for r in kept.collect()) == [1, 4]
    rows = {r[1]: r for r in quality.observation_rows(obs, rules, "d")}
    assert rows["k_not_null"][3:] == (3, 1)
    assert rows["v_not_null"][3:] == (3, 1)
    assert rows["k_small"][3:] == (1, 3)
    report = {r.rule: (r.passed, r.failed) for r in quality.report(df, rules, "d").collect()}
    assert report == {"k_not_null": (3, 1), "v_not_null": (3, 1), "k_small": (1, 3)}


def test_only_eight_digit_keys_are_dates(spark):
    rows = spark.createDataFrame([(20240101,), (202401011,), (240101,), (20240230,), (None,)], "k int")
    found = [r[0] for r in rows.select(C.key_to_date("k").cast("string")).collect()]
    assert found == ["2024-01-01", None, None, None, None]
