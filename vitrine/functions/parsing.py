"""Strict parsing of amount text.

Amounts arrive as dot-decimal text (``245.0``, ``49.00``, ``27``). Lines of orders that
were never paid may hold text such as ``12,5``, ``EUR 35`` or ``1 250.00``; those lines
are filtered out before parsing, and an unparseable amount on a line that is summed
must stop the job rather than be skipped. Spark's own cast accepts forms the export
never produces (blanks, exponents, more decimals that it would round), so the text is
checked against the exact grammar first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dot-decimal amount text: optional minus, digits, optional point with one or two digits.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"


def is_amount_text(text: Column) -> Column:
    """True when ``text`` is a well-formed dot-decimal amount, null when it is null."""
    return text.rlike(AMOUNT_PATTERN)


def parse_amount(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """Exact ``decimal(precision, scale)`` value of an amount text.

    Null stays null; any other text that is not a dot-decimal amount raises. Guard the
    call with ``F.when(kept, ...)`` so rows outside the report are never parsed.
    """
    decimal_type = f"decimal({precision},{scale})"
    return (
        F.when(text.isNull(), F.lit(None).cast(decimal_type))
        .when(is_amount_text(text), text.cast(decimal_type))
        .otherwise(F.raise_error(F.concat(F.lit("unparseable amount text: "), text)).cast(decimal_type))
    )
