"""Row scopes shared by every report: online listings, valid order lines, managed shops.

All status comparisons are exact and case-sensitive, as the exports are: ``Published``
or ``delivered`` are different values and are left out. Filters on raw columns reach
the Parquet scan as pushed predicates.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.periods import UNDATED_MONTH, text_month, text_year
from vitrine.operators.joins import broadcast_if_small
from vitrine.sources.tables import ORDER_MONTH_COLUMN

# Listing statuses of products that went online (sold-out and removed ones included).
ONLINE_STATUSES = ("accepted", "published", "awaiting_crop", "removed", "removed_by_seller", "sold_out")

# Order-line statuses that count as a sale on a paid order (aborted lines included).
VALID_LINE_STATUSES = (
    "NEW",
    "PENDING",
    "CONFIRMED",
    "SHIPPED",
    "DELIVERED",
    "TRANSFER_REQUESTED",
    "TRANSFER_PROCESSED",
    "ABORTED",
)

PAID_ORDER_STATUS = "paid"


def is_online(status: Column | None = None, statuses: Iterable[str] = ONLINE_STATUSES) -> Column:
    """True for a listing status (default: the ``status`` column) that means online."""
    status = F.col("status") if status is None else status
    return status.isin(list(statuses))


def is_valid_line(
    order_status: Column | None = None,
    line_status: Column | None = None,
    line_statuses: Iterable[str] = VALID_LINE_STATUSES,
) -> Column:
    """True for an order line that counts as a sale: a paid order and a kept line status."""
    order_status = F.col("order_status") if order_status is None else order_status
    line_status = F.col("line_status") if line_status is None else line_status
    return (order_status == F.lit(PAID_ORDER_STATUS)) & line_status.isin(list(line_statuses))


def online_listings(products: DataFrame, statuses: Iterable[str] = ONLINE_STATUSES) -> DataFrame:
    """Products that went online, with ``created_year`` and ``created_month`` read from
    the creation text (null when it is null; a non-integer field fails the job)."""
    return products.where(is_online(F.col("status"), statuses)).withColumns(
        {
            "created_year": text_year(F.col("created_at")),
            "created_month": text_month(F.col("created_at")),
        }
    )


def valid_order_lines(order_lines: DataFrame, line_statuses: Iterable[str] = VALID_LINE_STATUSES) -> DataFrame:
    """Order lines of paid orders with a kept line status; all columns unchanged."""
    return order_lines.where(is_valid_line(F.col("order_status"), F.col("line_status"), line_statuses))


def prune_order_months(lines: DataFrame, months: Iterable) -> DataFrame:
    """For order lines stored by order month, keep only the partitions of ``months`` (and
    of undated rows, which still get parsed); other layouts pass through unchanged.

    The filter is on the partition column, so Spark skips the other months' files.
    """
    if ORDER_MONTH_COLUMN not in lines.columns:
        return lines
    return lines.where(F.col(ORDER_MONTH_COLUMN).isin([*months, UNDATED_MONTH]))


def in_months(year: Column, month: Column, months: Iterable) -> Column:
    """True when (year, month) is one of ``months`` (dates, first of month)."""
    keys = [m.year * 12 + m.month - 1 for m in months]
    return (year * 12 + month - 1).isin(keys)


def month_slice(frame: DataFrame, text_column: str, months: Iterable) -> DataFrame:
    """Rows whose date text ``text_column`` names one of ``months`` (year and month read
    from its first two ``-``-separated fields). Apply it after the row filters, so only
    kept rows have their text parsed."""
    text = F.col(text_column)
    return frame.where(in_months(text_year(text), text_month(text), list(months)))


def union_months(slices: Iterable[DataFrame]) -> DataFrame:
    """Stack month slices, keeping repeated rows (UNION ALL by column name).

    Scanning once with a filter on several months is cheaper than a union of one scan
    per month; this is for slices that were computed separately.
    """
    frames = list(slices)
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def attach_manager(shops: DataFrame, managers: DataFrame) -> DataFrame:
    """Each shop with its manager's name looked up by ``am_id`` (null when none matches;
    a repeated lookup row repeats the shop). The lookup is broadcast only after its
    size is checked."""
    lookup = broadcast_if_small(managers.select("am_id", "manager"))
    return shops.join(lookup, on="am_id", how="left").select(*shops.columns, "manager")


def managed_shops(shops: DataFrame, managers: DataFrame, names: Iterable[str]) -> DataFrame:
    """Shops whose account manager is on the allow-list, with the manager's name.

    One row per (shop, lookup row) pair with equal ``am_id``; a null ``am_id`` never
    matches. The filter on the name makes the optimizer turn the lookup's outer join into
    an inner one and push the allow-list into the lookup's scan.
    """
    return attach_manager(shops, managers).where(F.col("manager").isin(list(names)))
