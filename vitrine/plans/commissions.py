"""Commission that shops owe the marketplace for their sales, as monthly statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.parsing import parse_amount
from vitrine.functions.periods import month_start
from vitrine.operators.aggregates import AMOUNT_SUM_TYPE
from vitrine.operators.filters import valid_order_lines
from vitrine.plans.sql_fragments import VALID_LINE, month_start_of
from vitrine.sinks.month_table import MonthTable, Staged
from vitrine.sources.tables import Marketplace

#: Rates as shops have them: 0.2, 0,2 or 20%.
RATE_PATTERN = r"\A[0-9]+(?:[.,][0-9]+)?%?\z"

STATEMENT_SCHEMA = T.StructType(
    [
        T.StructField("shop_id", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("gmv", T.DecimalType(28, 2)),
        T.StructField("commission_rate", T.StringType()),
        T.StructField("commission", T.DecimalType(28, 2)),
    ]
)


def commission_of(gmv: Column, rate: Column) -> Column:
    """``gmv`` times the rate text, rounded once to cents; null if the text is no rate or above 1."""
    percent = rate.endswith("%")
    number = F.when(rate.rlike(RATE_PATTERN), F.translate(rate, ",%", ".").try_cast("decimal(15,12)"))
    exact = gmv.cast("decimal(22,2)") * number
    owed = F.when(percent, F.round(exact, 0) * F.lit("0.01").cast("decimal(3,2)")).otherwise(F.round(exact, 2))
    return F.when(number <= F.when(percent, 100).otherwise(1), owed.cast(AMOUNT_SUM_TYPE))


def shop_commission_statements(tables: Marketplace) -> DataFrame:
    """Per sale month and shop: lines, GMV and commission; each line id counts once.

    A line belongs to the only shop of its seller, or to the only one of them that lists its SKU.
    Lines that fit no single shop are kept in a row of their month without a shop.
    """
    shops = tables.shops.where("seller_id is not null").select("seller_id", "shop_id").distinct()
    per_seller = shops.groupBy("seller_id").agg(F.count(F.lit(1)).alias("shops"), F.min("shop_id").alias("only_shop"))
    single = per_seller.where("shops = 1").select("seller_id", "only_shop")
    several = shops.join(per_seller.where("shops > 1").select("seller_id"), "seller_id", "left_semi")
    listing = (
        tables.products.where("sku is not null")
        .select("shop_id", "sku")
        .join(several, "shop_id")
        .groupBy("seller_id", "sku")
        .agg(F.min("shop_id").alias("listing_shop"), F.max("shop_id").alias("last"))
        .where("listing_shop = last")
        .drop("last")
    )
    # Sales shrink to one row per month, seller and SKU before they meet the shops.
    sales = (
        valid_order_lines(tables.order_lines)
        .select("line_id", "seller_id", "sku", month_start(F.col("ordered_at")).alias("sale_month"), parse_amount(F.col("gmv")).alias("amount"))
        .dropDuplicates(["line_id"])
        .groupBy("sale_month", "seller_id", "sku")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    )
    billed = (
        sales.join(single, "seller_id", "left")
        .join(listing, ["seller_id", "sku"], "left")
        .groupBy("sale_month", F.coalesce("only_shop", "listing_shop").alias("shop_id"))
        .agg(F.sum("n").alias("lines"), F.coalesce(F.sum("amount"), F.lit(0)).cast(AMOUNT_SUM_TYPE).alias("gmv"))
    )
    rates = tables.shops.select("shop_id", "commission_rate")
    return billed.join(rates, "shop_id", "left").select(
        "sale_month", "shop_id", "lines", "gmv", "commission_rate", commission_of(F.col("gmv"), F.col("commission_rate")).alias("commission")
    )


def statement_table(spark: SparkSession, root: str) -> MonthTable:
    """The statements at ``root``, partitioned by month."""
    return MonthTable(spark, root, STATEMENT_SCHEMA)


def publish_statements(tables: Marketplace, table: MonthTable) -> Staged:
    """Write the statements of every month with sales, in place of those the table has."""
    sold = valid_order_lines(tables.order_lines).select(month_start(F.col("ordered_at")).alias("month")).distinct()
    months = [row.month for row in sold.collect()]
    return table.publish(shop_commission_statements(tables).withColumnRenamed("sale_month", "report_month"), months)


SHOP_COMMISSION_STATEMENTS_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM order_lines WHERE {VALID_LINE}),
owners AS (SELECT seller_id, count(*) AS shops, min(shop_id) AS shop_id FROM shops WHERE seller_id IS NOT NULL GROUP BY 1),
listing AS (
    SELECT s.seller_id, p.sku, min(s.shop_id) AS shop_id
    FROM products p JOIN shops s ON s.shop_id = p.shop_id GROUP BY 1, 2 HAVING count(DISTINCT s.shop_id) = 1
),
billed AS (
    SELECT {month_start_of('l.ordered_at')} AS sale_month,
           CASE WHEN o.shops = 1 THEN o.shop_id ELSE g.shop_id END AS shop_id,
           count(*) AS lines, coalesce(sum(CAST(l.gmv AS DECIMAL(18, 2))), 0) AS gmv
    FROM lines l LEFT JOIN owners o ON o.seller_id = l.seller_id
    LEFT JOIN listing g ON g.seller_id = l.seller_id AND g.sku = l.sku GROUP BY 1, 2
),
rated AS (
    SELECT b.*, s.commission_rate,
           CASE WHEN regexp_full_match(s.commission_rate, '[0-9]+([.,][0-9]+)?%?')
                THEN CAST(replace(rtrim(s.commission_rate, '%'), ',', '.') AS DECIMAL(12, 6))
                     * CASE WHEN s.commission_rate LIKE '%\\%' ESCAPE '\\' THEN 0.01 ELSE 1.00 END END AS rate
    FROM billed b LEFT JOIN shops s ON s.shop_id = b.shop_id
)
SELECT sale_month, shop_id, lines, gmv, commission_rate,
       CASE WHEN rate <= 1 THEN round(CAST(gmv AS DECIMAL(18, 2)) * rate, 2) END AS commission
FROM rated
"""
