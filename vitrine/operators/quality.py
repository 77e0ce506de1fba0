"""Data-quality checks on the raw extracts.

The exports are dirty in known ways: order lines exported twice, unparseable dates or
amounts on unpaid orders, SKUs that match no listing, status spellings the exact report
filters would drop, and SKUs relisted several times. Each check is one or two shuffles
keyed on the narrowest column that answers it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.parsing import is_amount_text
from vitrine.operators.filters import is_online, valid_order_lines
from vitrine.operators.joins import left_join_skipping_null_keys

#: Rows that one task compares when repeats are removed.
ROWS_A_TASK = 500_000


def duplicate_order_lines(order_lines: DataFrame) -> DataFrame:
    """Line ids exported more than once, their number of copies and whether all copies
    are equal in every column (two nulls counting as equal).

    Repeated ids are found by shuffling the id alone; only their rows are compared.
    """
    repeated = (
        order_lines.groupBy("line_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    )
    variants = (
        order_lines.join(repeated.select("line_id"), on="line_id", how="left_semi")
        .groupBy(*order_lines.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("line_id")
        .agg(F.count(F.lit(1)).alias("variants"))
    )
    return repeated.join(variants, on="line_id", how="inner").select(
        "line_id", "copies", (F.col("variants") == 1).alias("identical")
    )


def dedupe_order_lines(order_lines: DataFrame) -> DataFrame:
    """Order lines with exact repeats removed: one row per distinct row.

    The rows are dealt over as many tasks as their number asks for, so a task's memory does
    not grow with the table. Counting them reads only the footers of a Parquet table.
    """
    tasks = order_lines.count() // ROWS_A_TASK + 1
    return order_lines.repartition(tasks, *order_lines.columns).distinct()


def _bad_ordered_at() -> F.Column:
    fields = F.split(F.col("ordered_at"), "-")
    year = F.get(fields, 0).try_cast("int")
    month = F.get(fields, 1).try_cast("int")
    return year.isNull() | month.isNull() | (month < 1) | (month > 12)


def quarantine_reason() -> F.Column:
    """Why an order line cannot be parsed, or null when it is clean."""
    bad_gmv = F.col("gmv").isNotNull() & ~F.coalesce(is_amount_text(F.col("gmv")), F.lit(False))
    return F.when(_bad_ordered_at(), F.lit("bad_ordered_at")).when(bad_gmv, F.lit("bad_gmv"))


def orphan_order_lines(order_lines: DataFrame, products: DataFrame, shops: DataFrame) -> DataFrame:
    """Lines whose non-null SKU matches no listing or whose non-null seller owns no shop."""
    skus = products.select("sku").where(F.col("sku").isNotNull()).distinct().withColumn("_known_sku", F.lit(True))
    sellers = (
        shops.select("seller_id").where(F.col("seller_id").isNotNull()).distinct().withColumn("_known_seller", F.lit(True))
    )
    lines = order_lines.select("line_id", "sku", "seller_id")
    flagged = (
        left_join_skipping_null_keys(left_join_skipping_null_keys(lines, skus, "sku"), sellers, "seller_id")
        .select(
            "line_id",
            "sku",
            "seller_id",
            (F.col("sku").isNotNull() & F.col("_known_sku").isNull()).alias("unknown_sku"),
            (F.col("seller_id").isNotNull() & F.col("_known_seller").isNull()).alias("unknown_seller"),
        )
        .where(F.col("unknown_sku") | F.col("unknown_seller"))
    )
    reason = (
        F.when(F.col("unknown_sku") & F.col("unknown_seller"), "both")
        .when(F.col("unknown_sku"), "unknown_sku")
        .otherwise("unknown_seller")
    )
    return flagged.select("line_id", "sku", "seller_id", reason.alias("reason")).dropDuplicates(["line_id"])


def relisted_skus(products: DataFrame) -> DataFrame:
    """SKUs carried by more than one listing, with how many went online and in how many shops."""
    return (
        products.where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count(F.when(is_online(F.col("status")), 1)).alias("online_listings"),
            F.count_distinct("shop_id").alias("shops"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
        .where(F.col("listings") > 1)
    )


def status_value_profile(products: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Every stored status value with its row count and whether it is canonically spelt
    (lower case for listing and order statuses, upper case for line statuses, no
    surrounding blanks). Order lines are scanned once for both of their fields."""
    listing = products.select(F.lit("products.status").alias("field"), F.col("status").alias("value"))
    lines = order_lines.select(
        F.explode(
            F.array(
                F.struct(F.lit("order_lines.order_status").alias("field"), F.col("order_status").alias("value")),
                F.struct(F.lit("order_lines.line_status").alias("field"), F.col("line_status").alias("value")),
            )
        ).alias("pair")
    ).select("pair.field", "pair.value")
    counts = listing.unionByName(lines).groupBy("field", "value").agg(F.count(F.lit(1)).alias("rows"))
    cased = F.when(F.col("field") == "order_lines.line_status", F.upper("value")).otherwise(F.lower("value"))
    canonical = F.coalesce((F.col("value") == cased) & (F.col("value") == F.trim("value")), F.lit(False))
    return counts.select("field", "value", "rows", canonical.alias("canonical"))


def foreign_sku_sales(order_lines: DataFrame, products: DataFrame, shops: DataFrame) -> DataFrame:
    """Valid lines whose SKU is listed only by shops of other sellers.

    ``listing_sellers`` is the number of distinct sellers whose shops list the SKU.
    """
    listing_sellers = (
        products.where(F.col("sku").isNotNull())
        .select("sku", "shop_id")
        .join(shops.select("shop_id", "seller_id"), on="shop_id", how="inner")
        .select("sku", "seller_id")
        .distinct()
    )
    per_sku = listing_sellers.groupBy("sku").agg(F.count(F.lit(1)).alias("listing_sellers"))
    lines = (
        valid_order_lines(order_lines)
        .where(F.col("sku").isNotNull() & F.col("seller_id").isNotNull())
        .select("line_id", "sku", "seller_id")
    )
    return (
        lines.join(per_sku, on="sku", how="inner")
        .join(listing_sellers, on=["sku", "seller_id"], how="left_anti")
        .dropDuplicates(["line_id"])
        .select("line_id", "sku", "seller_id", "listing_sellers")
    )
