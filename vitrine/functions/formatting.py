"""Display formats of the published scorecard.

The spreadsheet the scorecard feeds expects French-style amounts (a decimal comma and
no digit grouping, with a zero in the second decimal place dropped), plain integers,
and ``0`` in place of a few missing fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_amount(amount: Column) -> Column:
    """Render an exact two-decimal amount: ``150.50`` -> ``150,5``, ``100.00`` -> ``100,0``,
    ``20.25`` -> ``20,25``; zero and missing both render as ``0``."""
    text = amount.cast("decimal(38,2)").cast("string")
    trimmed = F.regexp_replace(text, r"(\.[0-9])0$", "$1")
    return F.when(amount.isNull() | (amount == 0), F.lit("0")).otherwise(F.translate(trimmed, ".", ","))


def format_integer(value: Column) -> Column:
    """Render an integer as plain digits; missing renders as ``0``."""
    return F.coalesce(value.cast("bigint"), F.lit(0)).cast("string")


def fill_display_nulls(text: Column, zero: bool) -> Column:
    """Missing text renders as ``0`` for the zero-filled columns, else as an empty field."""
    return F.coalesce(text, F.lit("0" if zero else ""))
