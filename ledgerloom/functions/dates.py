"""Date helpers for batch jobs: safe construction from parts and anniversaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import as_col


def date_lit(d: dt.date | None) -> Column:
    """A date literal that works for every year from 1 to 9999.

    ``lit(date)`` goes through a text form without zero-padded years and fails
    for years below 1000; the ISO form always has four digits."""
    return F.lit(None).cast("date") if d is None else F.lit(d.isoformat()).cast("date")


def batch_date(run_date: dt.date) -> dt.date:
    """The business date a nightly batch processes: the day before the run."""
    return run_date - dt.timedelta(days=1)


def format_date(d: Column | str) -> Column:
    """A date as day-month-year, e.g. 15-03-2024."""
    return F.date_format(as_col(d), "dd-MM-yyyy")


def parts_form_date(y: Column | str, m: Column | str, d: Column | str) -> Column:
    """True when year (1-9999), month and day are all present and name a real
    Gregorian date; never raises."""
    y, m, d = as_col(y), as_col(m), as_col(d)
    first = F.when(y.between(1, 9999) & m.between(1, 12), F.make_date(y, m, F.lit(1)))
    return F.coalesce(d.between(F.lit(1), F.dayofmonth(F.last_day(first))), F.lit(False))


def date_from_parts(y: Column | str, m: Column | str, d: Column | str) -> Column:
    """The date of the given parts, or NULL when they form no date (30 February,
    month 13, zero parts, a missing part).  Unlike ``make_date`` it never fails
    the query under ANSI mode."""
    y, m, d = as_col(y), as_col(m), as_col(d)
    return F.when(parts_form_date(y, m, d), F.make_date(y, m, d))


def anniversary_of(y: Column | str, m: Column | str, d: Column | str, batch: dt.date) -> Column:
    """Rows whose date parts fall on the batch's day and month in an earlier year.

    The equality and range tests use the raw part columns so Parquet can skip
    row groups; the validity test then drops impossible dates (29 February in a
    non-leap year)."""
    y, m, d = as_col(y), as_col(m), as_col(d)
    return (
        (m == F.lit(batch.month))
        & (d == F.lit(batch.day))
        & (y < F.lit(batch.year))
        & (y >= F.lit(1))
        & parts_form_date(y, m, d)
    )
