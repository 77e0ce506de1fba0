"""Column-level building blocks: periods, strict parsing and display formatting."""

from vitrine.functions.formatting import fill_display_nulls, format_amount, format_integer
from vitrine.functions.parsing import AMOUNT_PATTERN, parse_amount
from vitrine.functions.periods import (
    add_months,
    close_timestamp,
    day_bound_timestamp,
    month_id_label,
    month_name_label,
    month_range,
    month_start,
    previous_month,
    reporting_month,
    reporting_month_col,
    text_date,
    text_month,
    text_year,
    utc_date,
)

__all__ = [
    "AMOUNT_PATTERN",
    "add_months",
    "close_timestamp",
    "day_bound_timestamp",
    "fill_display_nulls",
    "format_amount",
    "format_integer",
    "month_id_label",
    "month_name_label",
    "month_range",
    "month_start",
    "parse_amount",
    "previous_month",
    "reporting_month",
    "reporting_month_col",
    "text_date",
    "text_month",
    "text_year",
    "utc_date",
]
