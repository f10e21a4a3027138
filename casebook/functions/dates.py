"""The case date rule and calendar helpers.

Case dates arrive as free text. A text is a date when, after removing leading
and trailing spaces (U+0020 only), it is written ``yyyy-MM-dd`` (4-digit year,
2-digit month and day) or ``M/d/yyyy`` (1- or 2-digit month and day, 4-digit
year) and names a real calendar day. Everything else (times of day, ``T``
forms, ``yyyyMMdd``, day-first text, Feb 30, ``N/A``, blanks) reads as null.
Years are kept as written, so a wrong century stays visible downstream.

Everything is built-in expressions, inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date shapes (after trimming spaces): ISO yyyy-MM-dd and US M/d/yyyy.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_case_date(c, extra_formats=()) -> Column:
    """Read a text column as a date by the case date rule; null when it is not one.

    The text's shape is checked with a regular expression, its year, month
    and day are cut out as numbers, and the day is checked against the
    month's length (leap years included) before `make_date` builds the date.
    This avoids a datetime formatter and its failed-parse exceptions on every
    row. Year 0 is not a calendar year and reads as null. `extra_formats`
    (Spark datetime patterns) are tried, in order, on texts of neither shape.
    """
    t = F.trim(_col(c))
    iso = t.rlike(ISO_DATE)
    us = t.rlike(US_DATE)
    y = F.when(iso, F.substring(t, 1, 4)).when(us, F.substring_index(t, "/", -1)).try_cast("int")
    m = F.when(iso, F.substring(t, 6, 2)).when(us, F.substring_index(t, "/", 1)).try_cast("int")
    d = F.when(iso, F.substring(t, 9, 2)).when(us, F.substring_index(F.substring_index(t, "/", 2), "/", -1)).try_cast("int")
    real_day = (
        (y >= 1) & (m >= 1) & (m <= 12) & (d >= 1)
        & (d <= F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1)))))
    )
    out = F.when(real_day, F.make_date(y, m, d))
    for pattern in extra_formats:
        out = F.coalesce(out, F.when(~iso & ~us, F.try_to_date(t, pattern)))
    return out


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def month_start(d) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")
