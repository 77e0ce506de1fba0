"""Keyed aggregates of the scorecard, computed for one or many reporting months at once.

Each fact table is scanned once: a row contributes to the reporting month it falls in
(as "this month") and to the month after (as "the month before"), so a backfill of many
months costs one pass, not one per month. Aggregates are partial before the shuffle,
so a shop or seller holding a large share of rows still sends one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.parsing import parse_amount
from vitrine.functions.periods import text_month, text_year
from vitrine.operators.filters import prune_order_months

AMOUNT_SUM_TYPE = "decimal(28,2)"


def month_index_of(d: date) -> int:
    """Months since year 0 of a date, so consecutive months differ by one."""
    return d.year * 12 + d.month - 1


def month_index(year: Column, month: Column) -> Column:
    """Column form of :func:`month_index_of` for parsed year and month columns."""
    return year * 12 + month - 1


def month_of_index(index: Column) -> Column:
    """First day of the month with month index ``index``."""
    return F.make_date(F.floor(index / 12).cast("int"), (F.pmod(index, F.lit(12)) + 1).cast("int"), F.lit(1))


def report_scope(report_months: Sequence[date]) -> tuple[list[int], list[int]]:
    """Month indexes of the reporting months, and of those months plus the ones before."""
    keys = sorted({month_index_of(m) for m in report_months})
    scope = sorted(set(keys) | {k - 1 for k in keys})
    return keys, scope


def months_in_scope(report_months: Sequence[date]) -> list[date]:
    """The reporting months and the months before them, as first days of months."""
    _, scope = report_scope(report_months)
    return [date(k // 12, k % 12 + 1, 1) for k in scope]


def this_and_next_month(index: Column) -> Column:
    """Each row once as its own month's row and once as the following month's."""
    return F.explode(
        F.array(
            F.struct(index.alias("report_index"), F.lit(True).alias("in_month")),
            F.struct((index + 1).alias("report_index"), F.lit(False).alias("in_month")),
        )
    )


def first_listing(online: DataFrame) -> DataFrame:
    """Per shop, the smallest ``created_at`` text (binary order) among its online listings."""
    return (
        online.where(F.col("shop_id").isNotNull())
        .groupBy("shop_id")
        .agg(F.min("created_at").alias("first_listed_at"))
    )


def first_per_key(frame: DataFrame, key: str, order: str, carry: Sequence[str]) -> DataFrame:
    """Top one per group: for each ``key``, the ``order`` value that sorts first (nulls
    last) and the ``carry`` columns of that row (the smallest ones on ties).

    A single ``min`` over a struct keeps this a partial aggregate, so a key holding a
    large share of the rows sends one row per task to the shuffle; a null ``order`` sorts
    after every value, so it is picked only when the group has nothing else.
    """
    best = F.min(F.struct(F.col(order).isNull().alias("_missing"), order, *carry))
    return frame.groupBy(key).agg(best.alias("_best")).select(
        key, *[F.col(f"_best.{c}").alias(c) for c in (order, *carry)]
    )


def first_listing_with_product(online: DataFrame) -> DataFrame:
    """Per shop, the earliest online listing's ``created_at`` and ``product_id``."""
    first = first_per_key(online.where(F.col("shop_id").isNotNull()), "shop_id", "created_at", ["product_id"])
    return first.select("shop_id", F.col("created_at").alias("first_listed_at"), "product_id")


def listing_counts(online: DataFrame, report_months: Sequence[date]) -> DataFrame:
    """Per (shop, reporting month): online listings with a SKU created in the month
    (``listings_m``) and in the month before (``listings_prev``); repeats count.

    A shop with listings in scope but none carrying a SKU appears with zeros.
    """
    keys, scope = report_scope(report_months)
    created = month_index(text_year(F.col("created_at")), text_month(F.col("created_at")))
    rows = (
        online.where(F.col("shop_id").isNotNull() & F.col("created_at").isNotNull())
        .select("shop_id", created.alias("created_index"), F.col("sku").isNotNull().alias("has_sku"))
        .where(F.col("created_index").isin(scope))
        .select("shop_id", "has_sku", this_and_next_month(F.col("created_index")).alias("slot"))
        .where(F.col("slot.report_index").isin(keys))
    )
    in_month = F.col("slot.in_month")
    return rows.groupBy("shop_id", F.col("slot.report_index").alias("report_index")).agg(
        F.count(F.when(in_month & F.col("has_sku"), 1)).alias("listings_m"),
        F.count(F.when(~in_month & F.col("has_sku"), 1)).alias("listings_prev"),
    ).select("shop_id", month_of_index(F.col("report_index")).alias("report_month"), "listings_m", "listings_prev")


def listing_summary(online: DataFrame, report_month: date) -> DataFrame:
    """Per shop, in one pass over online listings: the first listing over all time and
    the listings with a SKU created in ``report_month`` and in the month before."""
    keys, _ = report_scope([report_month])
    created = month_index(text_year(F.col("created_at")), text_month(F.col("created_at")))
    with_sku = F.col("sku").isNotNull()
    return (
        online.where(F.col("shop_id").isNotNull())
        .groupBy("shop_id")
        .agg(
            F.min("created_at").alias("first_listed_at"),
            F.count(F.when(with_sku & (created == keys[0]), 1)).alias("listings_m"),
            F.count(F.when(with_sku & (created == keys[0] - 1), 1)).alias("listings_prev"),
        )
        .withColumn("report_month", F.lit(report_month))
    )


def seller_gmv(valid_lines: DataFrame, report_months: Sequence[date]) -> DataFrame:
    """Per (seller, reporting month): exact GMV of valid lines in the month (``gmv_m``)
    and in the month plus the month before (``gmv_2m``).

    Amounts are parsed only on lines inside those months; an unparseable one fails the
    job. Null amounts are skipped and a period without any amount sums to 0.
    """
    keys, scope = report_scope(report_months)
    sold = month_index(text_year(F.col("ordered_at")), text_month(F.col("ordered_at")))
    in_scope = (
        prune_order_months(valid_lines, months_in_scope(report_months))
        .where(F.col("seller_id").isNotNull())
        .select("seller_id", "gmv", sold.alias("sale_index"))
        .where(F.col("sale_index").isin(scope))
    )
    zero = F.lit(0).cast(AMOUNT_SUM_TYPE)
    if len(keys) == 1:
        # One month: each line is aggregated once, with the month as a condition.
        amount = parse_amount(F.col("gmv"))
        return in_scope.groupBy("seller_id").agg(
            F.coalesce(F.sum(F.when(F.col("sale_index") == keys[0], amount)), zero).cast(AMOUNT_SUM_TYPE).alias("gmv_m"),
            F.coalesce(F.sum(amount), zero).cast(AMOUNT_SUM_TYPE).alias("gmv_2m"),
        ).select("seller_id", F.lit(date(keys[0] // 12, keys[0] % 12 + 1, 1)).alias("report_month"), "gmv_m", "gmv_2m")
    rows = in_scope.select(
        "seller_id", parse_amount(F.col("gmv")).alias("amount"), this_and_next_month(F.col("sale_index")).alias("slot")
    ).where(F.col("slot.report_index").isin(keys))
    return rows.groupBy("seller_id", F.col("slot.report_index").alias("report_index")).agg(
        F.coalesce(F.sum(F.when(F.col("slot.in_month"), F.col("amount"))), zero).cast(AMOUNT_SUM_TYPE).alias("gmv_m"),
        F.coalesce(F.sum("amount"), zero).cast(AMOUNT_SUM_TYPE).alias("gmv_2m"),
    ).select("seller_id", month_of_index(F.col("report_index")).alias("report_month"), "gmv_m", "gmv_2m")


def pivot_managers(frame: DataFrame, managers: Sequence[str], value: str, key: str = "manager") -> DataFrame:
    """Per-manager values turned into one row with a column per manager, in the order of
    ``managers``; a manager without a value shows 0. The pivot values are given, so Spark
    needs no extra pass to discover them."""
    return frame.groupBy().pivot(key, list(managers)).agg(F.sum(value)).fillna(0)


def distinct_count(column: str) -> Column:
    """Exact count of distinct non-null values of ``column``."""
    return F.count_distinct(F.col(column))
