"""The report's intermediate tables, exposed on their own for checks and drill-downs.

Each function returns the rows one step of the monthly report works on: managed shops,
online listings, valid and typed order lines, first listings, listing counts, seller
GMV, the shop-to-listing join and the reporting calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.parsing import parse_amount
from vitrine.functions.periods import (
    DEFAULT_CUTOFF_DAY,
    month_id_label,
    month_name_label,
    reporting_month_col,
    text_date,
    text_month,
    text_year,
)
from vitrine.operators import aggregates
from vitrine.operators.filters import (
    managed_shops,
    month_slice,
    prune_order_months,
    online_listings,
    valid_order_lines,
)
from vitrine.operators.joins import left_join_keep_unmatched
from vitrine.plans.params import ReportParams
from vitrine.plans.sql_fragments import (
    MANAGED_SHOPS_CTE,
    M_INDEX,
    ONLINE,
    P_INDEX,
    REPORT_MANAGER_LIST,
    VALID_LINE,
    amount_of,
    month_index_of,
    month_of,
    year_of,
)
from vitrine.sources.tables import PRODUCT_COLUMNS, SHOP_COLUMNS, Marketplace


def typed_order_lines(tables: Marketplace, params: ReportParams) -> DataFrame:
    """Valid lines of the month and the month before with parsed year, month and amount.

    Only kept rows are parsed; an unparseable amount among them fails the job.
    """
    year, month = text_year(F.col("ordered_at")), text_month(F.col("ordered_at"))
    months = [params.previous, params.month]
    kept = month_slice(valid_order_lines(prune_order_months(tables.order_lines, months)), "ordered_at", months)
    return kept.select(
        "line_id",
        "order_number",
        "sku",
        "seller_id",
        year.alias("sale_year"),
        month.alias("sale_month"),
        parse_amount(F.col("gmv")).alias("gmv"),
    )


def first_listing_per_shop(tables: Marketplace) -> DataFrame:
    """Each shop's earliest online listing over all time, with one such ``product_id``."""
    return aggregates.first_listing_with_product(online_listings(tables.products))


def listing_counts(tables: Marketplace, params: ReportParams) -> DataFrame:
    """Per shop: online listings with a SKU created in the month and the month before."""
    return aggregates.listing_counts(online_listings(tables.products), [params.month]).drop("report_month")


def seller_gmv(tables: Marketplace, params: ReportParams) -> DataFrame:
    """Per seller: exact GMV of valid lines in the month and over the two months."""
    return aggregates.seller_gmv(valid_order_lines(tables.order_lines), [params.month]).drop("report_month")


def shop_listings(tables: Marketplace, params: ReportParams) -> DataFrame:
    """Managed shops joined to all their online listings; a shop with none keeps one row."""
    managed = managed_shops(tables.shops, tables.managers, params.managers).select("shop_id", "manager")
    online = online_listings(tables.products).where(F.col("shop_id").isNotNull())
    joined = left_join_keep_unmatched(managed, online, "shop_id", ["product_id", "sku", "created_at"])
    return joined.select("shop_id", "manager", "product_id", "sku", "created_at")


def unmanaged_shops(tables: Marketplace, params: ReportParams) -> DataFrame:
    """Shops left out of the scorecard, with why: no manager, an unknown one, or one not listed."""
    listed = F.col("manager").isin(list(params.managers))
    per_id = tables.managers.groupBy("am_id").agg(F.max(F.coalesce(listed, F.lit(False))).alias("listed"))
    shops = tables.shops.select("shop_id", "am_id")
    reason = (
        F.when(F.col("am_id").isNull(), "no_am_id")
        .when(F.col("listed").isNull(), "unknown_am_id")
        .otherwise("not_listed")
    )
    return (
        shops.join(per_id, on="am_id", how="left")
        .where(~F.coalesce(F.col("listed"), F.lit(False)))
        .select("shop_id", "am_id", reason.alias("reason"))
    )


def repeated_key_check(tables: Marketplace, params: ReportParams) -> DataFrame:
    """Values that break a key expected to be unique, with their number of rows.

    ``managed_shop_id`` violations stop the monthly report; sellers owning several
    shops (``shop_seller_id``) are expected and listed for information.
    """
    managed = managed_shops(tables.shops, tables.managers, params.managers)
    shop_ids = (
        managed.groupBy(F.col("shop_id").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit("managed_shop_id").alias("key_name"), "value", "occurrences")
    )
    sellers = (
        tables.shops.where(F.col("seller_id").isNotNull())
        .groupBy(F.col("seller_id").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit("shop_seller_id").alias("key_name"), "value", "occurrences")
    )
    return shop_ids.unionByName(sellers)


def report_calendar(tables: Marketplace, cutoff_day: int = DEFAULT_CUTOFF_DAY) -> DataFrame:
    """For each order date taken as a run date: the month it reports, the month before,
    and the month's id and name labels."""
    days = tables.order_lines.select(text_date(F.col("ordered_at")).alias("run_date")).distinct()
    report = reporting_month_col(F.col("run_date"), cutoff_day)
    return days.select(
        "run_date",
        report.alias("report_month"),
        F.add_months(report, -1).alias("previous_month"),
        month_id_label(report).alias("month_id"),
        month_name_label(report).alias("month_name"),
    )


def managed_shop_rows(tables: Marketplace, params: ReportParams) -> DataFrame:
    """Managed shops: the eight shop columns and the manager's name."""
    return managed_shops(tables.shops, tables.managers, params.managers).select(*SHOP_COLUMNS, "manager")


def online_listing_rows(tables: Marketplace) -> DataFrame:
    """Listings that went online with their creation year and month."""
    return online_listings(tables.products).select(*PRODUCT_COLUMNS, "created_year", "created_month")


_TWO_MONTHS = f"{month_index_of('ordered_at')} IN ({P_INDEX}, {M_INDEX})"

MANAGED_SHOPS_SQL = f"WITH {MANAGED_SHOPS_CTE} SELECT * FROM managed"

ONLINE_LISTINGS_SQL = f"""
SELECT product_id, sku, created_at, status, created_by, shop_id, shop_name, price,
       {year_of('created_at')} AS created_year, {month_of('created_at')} AS created_month
FROM products WHERE {ONLINE}
"""

VALID_ORDER_LINES_SQL = f"SELECT * FROM order_lines WHERE {VALID_LINE}"

TYPED_ORDER_LINES_SQL = f"""
SELECT line_id, order_number, sku, seller_id, {year_of('ordered_at')} AS sale_year,
       {month_of('ordered_at')} AS sale_month, {amount_of('gmv')} AS gmv
FROM order_lines WHERE {VALID_LINE} AND {_TWO_MONTHS}
"""

FIRST_LISTING_PER_SHOP_SQL = f"""
SELECT shop_id, first_listed_at, product_id FROM (
    SELECT shop_id, created_at AS first_listed_at, product_id,
           row_number() OVER (PARTITION BY shop_id ORDER BY created_at ASC NULLS LAST, product_id) AS rn
    FROM products WHERE {ONLINE} AND shop_id IS NOT NULL
) WHERE rn = 1
"""

LISTING_COUNTS_SQL = f"""
SELECT shop_id,
       CAST(count(*) FILTER (WHERE sku IS NOT NULL AND {month_index_of('created_at')} = {M_INDEX}) AS BIGINT) AS listings_m,
       CAST(count(*) FILTER (WHERE sku IS NOT NULL AND {month_index_of('created_at')} = {P_INDEX}) AS BIGINT) AS listings_prev
FROM products
WHERE {ONLINE} AND shop_id IS NOT NULL AND {month_index_of('created_at')} IN ({P_INDEX}, {M_INDEX})
GROUP BY shop_id
"""

SELLER_GMV_SQL = f"""
SELECT seller_id,
       CAST(coalesce(sum({amount_of('gmv')}) FILTER (WHERE {month_index_of('ordered_at')} = {M_INDEX}), 0) AS DECIMAL(28,2)) AS gmv_m,
       CAST(coalesce(sum({amount_of('gmv')}), 0) AS DECIMAL(28,2)) AS gmv_2m
FROM order_lines WHERE {VALID_LINE} AND seller_id IS NOT NULL AND {_TWO_MONTHS}
GROUP BY seller_id
"""

SHOP_LISTINGS_SQL = f"""
WITH {MANAGED_SHOPS_CTE}
SELECT m.shop_id, m.manager, p.product_id, p.sku, p.created_at
FROM managed m LEFT JOIN (SELECT * FROM products WHERE {ONLINE}) p ON m.shop_id = p.shop_id
"""

UNMANAGED_SHOPS_SQL = f"""
WITH ids AS (
    SELECT am_id, bool_or(coalesce(manager IN ({REPORT_MANAGER_LIST}), false)) AS listed
    FROM managers GROUP BY am_id
)
SELECT s.shop_id, s.am_id,
       CASE WHEN s.am_id IS NULL THEN 'no_am_id' WHEN i.listed IS NULL THEN 'unknown_am_id' ELSE 'not_listed' END AS reason
FROM shops s LEFT JOIN ids i ON s.am_id = i.am_id
WHERE NOT coalesce(i.listed, false)
"""

REPEATED_KEY_CHECK_SQL = f"""
WITH {MANAGED_SHOPS_CTE}
SELECT 'managed_shop_id' AS key_name, shop_id AS value, CAST(count(*) AS BIGINT) AS occurrences
FROM managed GROUP BY shop_id HAVING count(*) > 1
UNION ALL
SELECT 'shop_seller_id', seller_id, CAST(count(*) AS BIGINT)
FROM shops WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1
"""

REPORT_CALENDAR_SQL = """
WITH days AS (SELECT DISTINCT CAST(substr(ordered_at, 1, 10) AS DATE) AS run_date FROM order_lines),
r AS (SELECT run_date, CAST(date_trunc('month', run_date - INTERVAL 4 DAY) AS DATE) AS report_month FROM days)
SELECT run_date, report_month, CAST(report_month - INTERVAL 1 MONTH AS DATE) AS previous_month,
       CAST(year(report_month) AS VARCHAR) || CAST(month(report_month) AS VARCHAR) AS month_id,
       monthname(report_month) AS month_name
FROM r
"""
