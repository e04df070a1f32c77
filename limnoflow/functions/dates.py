"""Date expressions: bucket labels, month-day keys and tolerant text parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_end_friday(d: str | Column) -> Column:
    """Label of the Saturday-to-Friday week holding ``d``: its Friday."""
    return F.next_day(F.date_sub(as_col(d), 1), "FRI")


def month_end(d: str | Column) -> Column:
    return F.last_day(as_col(d))


def year_end(d: str | Column) -> Column:
    return F.make_date(F.year(as_col(d)), F.lit(12), F.lit(31))


def leap_slot(d: str | Column) -> Column:
    """Day of year of the same month and day in the leap year 2000 (1..366)."""
    c = as_col(d)
    return F.dayofyear(F.make_date(F.lit(2000), F.month(c), F.dayofmonth(c)))


def in_month_day_window(d: str | Column, start: tuple[int, int], end: tuple[int, int]) -> Column:
    """True when the month-day of ``d`` lies in [start, end]; the window may wrap New Year."""
    c = as_col(d)
    md = F.month(c) * 100 + F.dayofmonth(c)
    lo = start[0] * 100 + start[1]
    hi = end[0] * 100 + end[1]
    if lo <= hi:
        return md.between(lo, hi)
    return (md >= lo) | (md <= hi)


def to_date_lit(value: str | dt.date) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def parse_lab_timestamp(text: str | Column) -> Column:
    """Parse laboratory collection times.

    Accepted forms: ``yyyy-MM-dd HH:mm:ss``, ``dd-MMM-yyyy HH:mm`` and
    ``dd-MMM-yy``.  Two-digit years 69 to 99 are 19xx, the rest 20xx.  Any
    other text gives null.
    """
    t = F.trim(as_col(text))
    iso = F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss"))
    long_form = F.try_to_timestamp(t, F.lit("dd-MMM-yyyy HH:mm"))
    short = F.try_to_timestamp(t, F.lit("dd-MMM-yy"))
    short = F.when(F.year(short) >= 2069, F.add_months(short, -1200).cast("timestamp_ntz")).otherwise(short)
    return (
        F.when(t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), iso.cast("timestamp_ntz"))
        .when(t.rlike(r"^\d{1,2}-[A-Za-z]{3}-\d{4} \d{1,2}:\d{2}$"), long_form.cast("timestamp_ntz"))
        .when(t.rlike(r"^\d{1,2}-[A-Za-z]{3}-\d{2}$"), short.cast("timestamp_ntz"))
    )


def parse_compact_date(text: str | Column) -> Column:
    """``yyyyMMdd`` text to a date; anything else is null."""
    t = as_col(text)
    return F.when(t.rlike(r"^\d{8}$"), F.try_to_date(t, "yyyyMMdd"))
