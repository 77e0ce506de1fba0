"""Checking extract headers against the columns the reports require.

Header names compare exactly and their order does not matter. Each required column is
reported ``ok`` or ``missing`` and every other header ``extra``; the monthly report
refuses to run while any required column is missing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from vitrine.sources.csv_extracts import MissingColumnsError
from vitrine.sources.tables import MANAGER_COLUMNS, PRODUCT_COLUMNS, SHOP_COLUMNS

# Columns each extract must carry for the monthly report, by canonical name.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "managers": MANAGER_COLUMNS,
    "shops": SHOP_COLUMNS,
    "products": PRODUCT_COLUMNS,
    "order_lines": ("order_number", "ordered_at", "order_status", "line_status", "sku", "seller_id", "gmv"),
}


def header_report(headers: Mapping[str, Sequence[str]], required=REQUIRED_COLUMNS) -> list[tuple[str, str, str]]:
    """(extract, column_name, status) for the required columns and extra headers."""
    rows = []
    for extract, present in headers.items():
        needed = required.get(extract, ())
        present_set = set(present)
        rows.extend((extract, c, "ok" if c in present_set else "missing") for c in needed)
        rows.extend((extract, c, "extra") for c in present if c not in set(needed))
    return rows


def validate_extract_schema(spark: SparkSession, headers: Mapping[str, Sequence[str]]) -> DataFrame:
    """The header report as a DataFrame."""
    return spark.createDataFrame(header_report(headers), "extract string, column_name string, status string")


def csv_headers(spark: SparkSession, path: str, encoding: str = "UTF-8") -> list[str]:
    """Header names of a CSV file, read from its first record only."""
    return list(
        spark.read.option("header", True).option("encoding", encoding).option("multiLine", True).csv(path).columns
    )


def require_columns(tables) -> None:
    """Raise when any table of a :class:`~vitrine.sources.tables.Marketplace` lacks a
    required column."""
    headers = {name: getattr(tables, name).columns for name in REQUIRED_COLUMNS}
    missing = [(e, c) for e, c, status in header_report(headers) if status == "missing"]
    if missing:
        raise MissingColumnsError(f"required columns missing: {missing}")
