"""Listings that don't sell, for account managers to follow up with their shops."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.parsing import parse_amount
from vitrine.functions.periods import text_date
from vitrine.operators.aggregates import AMOUNT_SUM_TYPE
from vitrine.operators.filters import managed_shops, valid_order_lines
from vitrine.plans.params import ReportParams
from vitrine.plans.sql_fragments import MANAGED_SHOPS_CTE, VALID_LINE
from vitrine.sources.tables import Marketplace

STALE_DAYS = 60


def stale_listings_by_shop(tables: Marketplace, params: ReportParams, days: int = STALE_DAYS) -> DataFrame:
    """Per managed shop, published listings older than ``days`` whose SKU nobody has sold since.

    Shops without any are listed with zeros. Order lines shrink to the last sale of each SKU
    before they meet the listings.
    """
    shops = managed_shops(tables.shops, tables.managers, params.managers).select("shop_id", "manager")
    listed = text_date(F.col("created_at"))
    old = tables.products.where(
        (F.col("status") == "published") & F.col("sku").isNotNull() & (listed < F.lit(params.as_of - timedelta(days=days)))
    )
    last_sale = valid_order_lines(tables.order_lines).groupBy("sku").agg(F.max(text_date(F.col("ordered_at"))).alias("last_sold"))
    stale = (
        old.select("shop_id", "sku", "created_at", "price")
        .join(shops.select("shop_id"), "shop_id", "left_semi")
        .join(last_sale, "sku", "left")
        .where(F.col("last_sold").isNull() | (F.col("last_sold") < listed))
        .groupBy("shop_id")
        .agg(
            F.count(F.lit(1)).alias("stale_listings"),
            F.sum(parse_amount(F.col("price"))).alias("asking_value"),
            F.min("created_at").alias("oldest_listed_at"),
        )
    )
    return shops.join(stale, "shop_id", "left").select(
        "shop_id",
        "manager",
        F.coalesce("stale_listings", F.lit(0)).alias("stale_listings"),
        F.coalesce("asking_value", F.lit(0)).cast(AMOUNT_SUM_TYPE).alias("asking_value"),
        "oldest_listed_at",
    )


STALE_LISTINGS_BY_SHOP_SQL = f"""
WITH {MANAGED_SHOPS_CTE},
stale AS (
    SELECT * FROM products p
    WHERE status = 'published' AND sku IS NOT NULL AND CAST(left(created_at, 10) AS DATE) < DATE '2018-04-03' - 60
      AND NOT EXISTS (
        SELECT 1 FROM order_lines o
        WHERE {VALID_LINE} AND o.sku = p.sku AND left(o.ordered_at, 10) >= left(p.created_at, 10))
)
SELECT m.shop_id, m.manager, count(s.product_id) AS stale_listings,
       coalesce(sum(CAST(s.price AS DECIMAL(18, 2))), 0) AS asking_value, min(s.created_at) AS oldest_listed_at
FROM managed m LEFT JOIN stale s ON s.shop_id = m.shop_id GROUP BY ALL
"""
