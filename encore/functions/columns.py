"""Column-level derivations of the music model, all built-in expressions (no Python workers).

Each function takes and returns a ``Column`` so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Device labels of the source system and the carry class each one maps to.
CARRYABLE_DEVICES = ("Mobile", "Smart Speaker")
FIXED_DEVICES = ("Desktop",)
UNKNOWN_DEVICE_CLASS = "No Data Found"

# Weekday names that make a day part of the weekend (exact text).
WEEKEND_DAYS = ("Saturday", "Sunday")

# Accepted email form: local part of ASCII letters, digits or ._%+-, '@', a domain of
# letters, digits, dots or hyphens, then a dot and two or more letters. One trailing line
# feed is tolerated; a carriage return is not.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\n?\z"

RECENT_RELEASE_YEAR = 2020


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_country(c) -> Column:
    """Upper-case by full Unicode case mapping, untrimmed; NULL stays NULL."""
    return F.upper(_col(c))


def first_token(c) -> Column:
    """Text before the first space: whole value without a space, '' when it starts with one."""
    return F.substring_index(_col(c), " ", 1)


def minutes_from_seconds(c) -> Column:
    """Seconds as minutes, rounded half up to two decimals."""
    return F.round(_col(c) / F.lit(60.0), 2)


def year_of(c) -> Column:
    return F.year(_col(c))


def month_name(c) -> Column:
    """Full English month name ('September')."""
    return F.date_format(_col(c), "MMMM")


def quarter_start(c) -> Column:
    """First day of the calendar quarter holding the date."""
    return F.trunc(_col(c), "quarter")


def iso_week(c) -> Column:
    """ISO-8601 week number (weeks start Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(_col(c))


def is_weekend(weekday) -> Column:
    """True for exactly 'Saturday' or 'Sunday', false for other text, NULL for NULL."""
    return _col(weekday).isin(*WEEKEND_DAYS)


def carry_class(device) -> Column:
    """'No' for fixed devices, 'Yes' for carryable ones, otherwise 'No Data Found'."""
    d = _col(device)
    return (
        F.when(d.isin(*FIXED_DEVICES), F.lit("No"))
        .when(d.isin(*CARRYABLE_DEVICES), F.lit("Yes"))
        .otherwise(F.lit(UNKNOWN_DEVICE_CLASS))
    )


def is_recent_release(release_date) -> Column:
    """True for releases from 2020 on; NULL dates count as not recent."""
    return F.coalesce(F.year(_col(release_date)) >= RECENT_RELEASE_YEAR, F.lit(False))


def is_valid_email(email) -> Column:
    """Whether the whole address matches EMAIL_PATTERN; never NULL."""
    return F.coalesce(_col(email).rlike(EMAIL_PATTERN), F.lit(False))


def yyyymmdd(d) -> Column:
    """The yyyymmdd integer of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(key) -> Column:
    """Read a yyyymmdd integer as a date; NULL when it has not eight digits or is not a real day."""
    return F.when(_col(key).between(10_000_101, 99_991_231), F.try_to_date(_col(key).cast("string"), "yyyyMMdd"))


def year_month(ts) -> Column:
    """UTC year-month of a timestamp as 'yyyy-MM'."""
    return F.date_format(_col(ts), "yyyy-MM")


def hours_between(later, earlier) -> Column:
    """(later - earlier) in hours as a double, microsecond exact."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(3_600_000_000.0)


def seconds_between(later, earlier) -> Column:
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)
