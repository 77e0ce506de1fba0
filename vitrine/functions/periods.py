"""Reporting periods.

A monthly report published on day ``cutoff_day`` or later covers the current calendar
month; one published on days 1 to ``cutoff_day - 1`` still covers the month before,
whose late orders are given those first days to land. Dates inside the extracts are
text: the year and month of a row are the first two ``-``-separated fields of the text,
read as integers with no time-zone conversion, so ``2018-01-01T00:30:00+01:00`` is
January 2018 even though it is a December instant in UTC.

Python helpers work on parameters (``datetime.date``); the ``Column`` helpers run on
Spark and stay inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_CUTOFF_DAY = 5


def add_months(month: date, n: int) -> date:
    """First day of the month ``n`` months after the month of ``month``."""
    index = month.year * 12 + (month.month - 1) + n
    return date(index // 12, index % 12 + 1, 1)


def previous_month(month: date) -> date:
    """First day of the month before ``month``; January rolls back to December."""
    return add_months(month, -1)


def reporting_month(as_of: date, cutoff_day: int = DEFAULT_CUTOFF_DAY) -> date:
    """First day of the month a run on ``as_of`` reports on."""
    return (as_of - timedelta(days=cutoff_day - 1)).replace(day=1)


def month_range(first: date, last: date) -> list[date]:
    """First days of every month from ``first`` through ``last``, in order."""
    start, end = first.replace(day=1), last.replace(day=1)
    months = []
    while start <= end:
        months.append(start)
        start = add_months(start, 1)
    return months


def reporting_month_col(run_date: Column, cutoff_day: int = DEFAULT_CUTOFF_DAY) -> Column:
    """Column form of :func:`reporting_month` for a column of run dates."""
    return F.trunc(F.date_sub(run_date, cutoff_day - 1), "month")


def _field(text: Column, index: int) -> Column:
    # ``get`` yields null past the end of the array; the ANSI cast raises on a
    # field that is not an integer, which is the intended failure.
    return F.get(F.split(text, "-"), index).cast("int")


def text_year(text: Column) -> Column:
    """Year of a date text: its first ``-``-separated field as an integer."""
    return _field(text, 0)


def text_month(text: Column) -> Column:
    """Month of a date text: its second ``-``-separated field as an integer."""
    return _field(text, 1)


def month_start(text: Column) -> Column:
    """First day of the month a date text names, as a ``DateType`` column."""
    return F.make_date(text_year(text), text_month(text), F.lit(1))


# Month given to rows whose date text does not name a month, when rows are stored by month.
UNDATED_MONTH = date(1970, 1, 1)


def month_or_undated(text: Column) -> Column:
    """First day of the month a date text names, or :data:`UNDATED_MONTH` when it names
    none; used to store rows by month without ever failing on a malformed text."""
    fields = F.split(text, "-")
    year, month = F.get(fields, 0).try_cast("int"), F.get(fields, 1).try_cast("int")
    valid = year.between(1, 9999) & month.between(1, 12)
    return F.when(valid, F.make_date(year, month, F.lit(1))).otherwise(F.lit(UNDATED_MONTH))


def text_date(text: Column) -> Column:
    """The date in the first ten characters of a timestamp text."""
    return F.substring(text, 1, 10).cast("date")


def close_timestamp(month: Column, cutoff_day: int = DEFAULT_CUTOFF_DAY) -> Column:
    """Instant a month's report closes: 00:00:00 UTC on ``cutoff_day`` of the next month."""
    following = F.add_months(month, 1)
    zero = F.lit(0)
    return F.make_timestamp(
        F.year(following), F.month(following), F.lit(cutoff_day), zero, zero, zero, F.lit("UTC")
    )


def day_bound_timestamp(day: Column, days_after: int) -> Column:
    """Instant 00:00:00 UTC of the ``days_after``-th day after ``day``."""
    bound = F.date_add(day, days_after)
    zero = F.lit(0)
    return F.make_timestamp(
        F.year(bound), F.month(bound), F.dayofmonth(bound), zero, zero, zero, F.lit("UTC")
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def month_id_label(month: Column) -> Column:
    """Unpadded month id of a month: year then month number, ``20183`` or ``201712``."""
    return F.date_format(month, "yyyyM")


def month_name_label(month: Column) -> Column:
    """English name of a month, ``March``."""
    return F.date_format(month, "MMMM")
