"""Data-quality reports over the extracts, and the statements that state their results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators import quality
from vitrine.plans.sql_fragments import ONLINE, VALID_LINE
from vitrine.sources.tables import Marketplace

QUARANTINE_COLUMNS = ("line_id", "ordered_at", "order_status", "gmv", "reason")


def duplicate_order_lines(tables: Marketplace) -> DataFrame:
    """Line ids exported more than once and whether their copies are identical."""
    return quality.duplicate_order_lines(tables.order_lines)


def orphan_order_lines(tables: Marketplace) -> DataFrame:
    """Lines whose SKU matches no listing or whose seller owns no shop."""
    return quality.orphan_order_lines(tables.order_lines, tables.products, tables.shops)


def relisted_skus(tables: Marketplace) -> DataFrame:
    """SKUs carried by more than one listing."""
    return quality.relisted_skus(tables.products)


def status_value_profile(tables: Marketplace) -> DataFrame:
    """Stored status spellings, their row counts and whether they are canonical."""
    return quality.status_value_profile(tables.products, tables.order_lines)


def foreign_sku_sales(tables: Marketplace) -> DataFrame:
    """Valid lines whose SKU is listed only by other sellers' shops."""
    return quality.foreign_sku_sales(tables.order_lines, tables.products, tables.shops)


def split_order_lines(order_lines: DataFrame) -> DataFrame:
    """Every order line with ``reason`` set when its date or amount text cannot be parsed."""
    return order_lines.withColumn("reason", quality.quarantine_reason())


DUPLICATE_ORDER_LINES_SQL = """
WITH ids AS (SELECT line_id, count(*) AS copies FROM order_lines GROUP BY line_id HAVING count(*) > 1),
variants AS (
    SELECT line_id, count(*) AS n FROM (SELECT DISTINCT * FROM order_lines WHERE line_id IN (SELECT line_id FROM ids))
    GROUP BY line_id
)
SELECT i.line_id, CAST(i.copies AS BIGINT) AS copies, v.n = 1 AS identical
FROM ids i JOIN variants v ON i.line_id = v.line_id
"""

DEDUPE_ORDER_LINES_SQL = "SELECT DISTINCT * FROM order_lines"

QUARANTINE_ORDER_LINES_SQL = """
WITH t AS (
    SELECT line_id, ordered_at, order_status, gmv,
           TRY_CAST(split_part(ordered_at, '-', 1) AS INTEGER) AS y,
           TRY_CAST(split_part(ordered_at, '-', 2) AS INTEGER) AS m
    FROM order_lines
)
SELECT line_id, ordered_at, order_status, gmv,
       CASE WHEN y IS NULL OR m IS NULL OR m < 1 OR m > 12 THEN 'bad_ordered_at' ELSE 'bad_gmv' END AS reason
FROM t
WHERE y IS NULL OR m IS NULL OR m < 1 OR m > 12
   OR (gmv IS NOT NULL AND NOT regexp_full_match(gmv, '-?[0-9]+(\\.[0-9]{1,2})?'))
"""

ORPHAN_ORDER_LINES_SQL = """
WITH flagged AS (
    SELECT DISTINCT line_id, sku, seller_id,
           sku IS NOT NULL AND sku NOT IN (SELECT sku FROM products WHERE sku IS NOT NULL) AS unknown_sku,
           seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM shops WHERE seller_id IS NOT NULL) AS unknown_seller
    FROM order_lines
)
SELECT line_id, sku, seller_id,
       CASE WHEN unknown_sku AND unknown_seller THEN 'both' WHEN unknown_sku THEN 'unknown_sku' ELSE 'unknown_seller' END AS reason
FROM flagged WHERE unknown_sku OR unknown_seller
"""

RELISTED_SKUS_SQL = f"""
SELECT sku, CAST(count(*) AS BIGINT) AS listings,
       CAST(count(*) FILTER (WHERE {ONLINE}) AS BIGINT) AS online_listings,
       CAST(count(DISTINCT shop_id) AS BIGINT) AS shops,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM products WHERE sku IS NOT NULL GROUP BY sku HAVING count(*) > 1
"""

STATUS_VALUE_PROFILE_SQL = """
WITH v AS (
    SELECT 'products.status' AS field, status AS value FROM products
    UNION ALL SELECT 'order_lines.order_status', order_status FROM order_lines
    UNION ALL SELECT 'order_lines.line_status', line_status FROM order_lines
)
SELECT field, value, CAST(count(*) AS BIGINT) AS rows,
       coalesce(value = CASE WHEN field = 'order_lines.line_status' THEN upper(value) ELSE lower(value) END
                AND value = trim(value), false) AS canonical
FROM v GROUP BY field, value
"""

FOREIGN_SKU_SALES_SQL = f"""
WITH listing_sellers AS (
    SELECT DISTINCT p.sku, s.seller_id FROM products p JOIN shops s ON p.shop_id = s.shop_id WHERE p.sku IS NOT NULL
),
per_sku AS (SELECT sku, count(*) AS n FROM listing_sellers GROUP BY sku)
SELECT DISTINCT l.line_id, l.sku, l.seller_id, CAST(k.n AS BIGINT) AS listing_sellers
FROM (SELECT * FROM order_lines WHERE {VALID_LINE} AND sku IS NOT NULL AND seller_id IS NOT NULL) l
JOIN per_sku k ON l.sku = k.sku
WHERE NOT EXISTS (SELECT 1 FROM listing_sellers x WHERE x.sku = l.sku AND x.seller_id = l.seller_id)
"""


def quarantined(split: DataFrame) -> DataFrame:
    """The quarantined rows of a split, with their reason."""
    return split.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
