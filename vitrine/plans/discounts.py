"""How far products sell below their asking price, per shop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.parsing import parse_amount
from vitrine.functions.periods import text_date
from vitrine.operators.asof import latest_not_after
from vitrine.operators.filters import is_online, valid_order_lines
from vitrine.plans.sql_fragments import ONLINE, VALID_LINE, amount_of
from vitrine.sources.tables import Marketplace


def shop_discounts(tables: Marketplace) -> DataFrame:
    """Per shop: lines sold with a known asking price, how many went below it, and by how
    much on average.

    A line's asking price is that of the latest online listing of its SKU created not after
    the sale. Valid lines with a SKU and an amount above 0 count, each line id once. A line
    whose listing has no shop or no price above 0 is left out.
    """
    lines = valid_order_lines(tables.order_lines).where(F.col("sku").isNotNull() & F.col("gmv").isNotNull())
    sold = (
        lines.select("line_id", "sku", text_date(F.col("ordered_at")).alias("sold_on"), parse_amount(F.col("gmv")).alias("paid"))
        .where(F.col("paid") > 0)
        .dropDuplicates(["line_id"])
        # Lines alike in all that matters are counted, so a best-selling SKU stays small.
        .groupBy("sku", "sold_on", "paid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    listings = tables.products.where(is_online()).select(
        "sku", text_date(F.col("created_at")).alias("listed_on"), "product_id", "shop_id", "price"
    )
    priced = (
        latest_not_after(sold, listings, "sku", "sold_on", "listed_on", "product_id", ["shop_id", "price"])
        .where(F.col("shop_id").isNotNull() & F.col("price").isNotNull())
        .select("shop_id", "n", "paid", parse_amount(F.col("price")).alias("asked"))
        .where(F.col("asked") > 0)
    )
    below = F.col("paid") < F.col("asked")
    share = 1 - F.col("paid").cast("double") / F.col("asked").cast("double")
    discounted = F.coalesce(F.sum(F.when(below, F.col("n"))), F.lit(0)).cast("bigint")
    return priced.groupBy("shop_id").agg(
        F.sum("n").alias("priced_lines"),
        discounted.alias("discounted_lines"),
        (F.sum(F.when(below, share * F.col("n"))) / F.sum(F.when(below, F.col("n")))).alias("mean_discount"),
    )


SHOP_DISCOUNTS_SQL = f"""
WITH sold AS (
    SELECT DISTINCT line_id, sku, CAST(substr(ordered_at, 1, 10) AS DATE) AS sold_on, {amount_of('gmv')} AS paid
    FROM order_lines WHERE {VALID_LINE} AND sku IS NOT NULL AND gmv IS NOT NULL
),
matched AS (
    SELECT s.line_id, s.paid, p.shop_id, p.price
    FROM sold s JOIN products p ON p.sku = s.sku AND CAST(substr(p.created_at, 1, 10) AS DATE) <= s.sold_on
    WHERE {ONLINE} AND s.paid > 0
    QUALIFY row_number() OVER (
        PARTITION BY s.line_id ORDER BY substr(p.created_at, 1, 10) DESC, p.product_id DESC) = 1
),
priced AS (
    SELECT shop_id, paid, {amount_of('price')} AS asked FROM matched
    WHERE shop_id IS NOT NULL AND price IS NOT NULL AND {amount_of('price')} > 0
)
SELECT shop_id, count(*) AS priced_lines, count(*) FILTER (WHERE paid < asked) AS discounted_lines,
       avg(1 - CAST(paid AS DOUBLE) / CAST(asked AS DOUBLE)) FILTER (WHERE paid < asked) AS mean_discount
FROM priced GROUP BY shop_id
"""
