"""Monthly KPIs: fresh-listing sales per account manager and the distinct order count.

Fresh-listing sales count, for the reporting month and the month before, the triples
(valid order line, managed shop of the line's seller, online listing created in those
months with the line's SKU). Repeated lines, several managed shops of one seller and
several listings of one SKU all multiply the count; by default a null SKU equals a null
SKU. Joining the raw rows would multiply them, so each side is first counted on its join
keys -- lines per (seller, SKU, month), listings per (SKU, month), shops per (seller,
manager) -- and the products of the counts are summed. The totals are the same and no
hot seller or null SKU turns into a row explosion.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.periods import close_timestamp, text_month, text_year
from vitrine.operators.aggregates import (
    distinct_count,
    month_index,
    months_in_scope,
    month_of_index,
    pivot_managers,
    report_scope,
    this_and_next_month,
)
from vitrine.operators.filters import managed_shops, online_listings, prune_order_months, valid_order_lines
from vitrine.operators.joins import left_join_skipping_null_keys
from vitrine.plans.params import ReportParams
from vitrine.plans.sql_fragments import (
    MANAGED_SHOPS_CTE,
    M_INDEX,
    ONLINE,
    P_INDEX,
    VALID_LINE,
    month_index_of,
    year_of,
    month_of,
)
from vitrine.sources.tables import Marketplace


def _order_lines(tables: Marketplace, months: Sequence[date]) -> DataFrame:
    """Order lines of the reporting months and the months before (all of them unless the
    lines are stored by order month)."""
    return prune_order_months(tables.order_lines, months_in_scope(months))


def sale_index() -> F.Column:
    """Index of the month in which a line was ordered."""
    return month_index(text_year(F.col("ordered_at")), text_month(F.col("ordered_at")))


def _created_index() -> F.Column:
    return month_index(text_year(F.col("created_at")), text_month(F.col("created_at")))


def _landed_by_close(index: F.Column) -> F.Column:
    """True for a line that had landed when the month of this index closed."""
    return F.col("synced_at") < close_timestamp(month_of_index(index))


def _lines_per_seller_sku(
    tables: Marketplace, months: Sequence[date], match_null_keys: bool, at_close: bool = False
) -> DataFrame:
    """Valid lines counted per (seller, SKU, reporting month) over each month and the one before.

    With ``at_close`` a reporting month counts only the lines that had landed when it closed.
    """
    keys, scope = report_scope(months)
    lines = valid_order_lines(_order_lines(tables, months)).where(F.col("seller_id").isNotNull())
    if not match_null_keys:
        lines = lines.where(F.col("sku").isNotNull())
    if at_close:
        # A line that lands after its own month closed can still be in time for the next report.
        landed = (
            lines.select("seller_id", "sku", "synced_at", sale_index().alias("idx"))
            .where(F.col("idx").isin(scope))
            .groupBy("seller_id", "sku", "idx")
            .agg(
                F.count(F.when(_landed_by_close(F.col("idx")), 1)).alias("own"),
                F.count(F.when(_landed_by_close(F.col("idx") + 1), 1)).alias("next"),
            )
        )
        slots = landed.select("seller_id", "sku", "own", "next", this_and_next_month(F.col("idx")).alias("slot"))
        return (
            slots.where(F.col("slot.report_index").isin(keys))
            .groupBy("seller_id", "sku", F.col("slot.report_index").alias("report_index"))
            .agg(F.sum(F.when(F.col("slot.in_month"), F.col("own")).otherwise(F.col("next"))).alias("lines"))
        )
    per_month = (
        lines.select("seller_id", "sku", sale_index().alias("idx"))
        .where(F.col("idx").isin(scope))
        .groupBy("seller_id", "sku", "idx")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_month.select("seller_id", "sku", "n", this_and_next_month(F.col("idx")).alias("slot"))
        .where(F.col("slot.report_index").isin(keys))
        .groupBy("seller_id", "sku", F.col("slot.report_index").alias("report_index"))
        .agg(F.sum("n").alias("lines"))
    )


def _listings_per_sku(tables: Marketplace, months: Sequence[date], match_null_keys: bool) -> DataFrame:
    """Online listings counted per (SKU, reporting month) over each month and the one before."""
    keys, scope = report_scope(months)
    online = online_listings(tables.products).where(F.col("created_at").isNotNull())
    if not match_null_keys:
        online = online.where(F.col("sku").isNotNull())
    per_month = (
        online.select("sku", _created_index().alias("idx"))
        .where(F.col("idx").isin(scope))
        .groupBy("sku", "idx")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_month.select("sku", "n", this_and_next_month(F.col("idx")).alias("slot"))
        .where(F.col("slot.report_index").isin(keys))
        .groupBy("sku", F.col("slot.report_index").alias("report_index"))
        .agg(F.sum("n").alias("listings"))
    )


def fresh_pairs_per_seller(
    tables: Marketplace, months: Sequence[date], match_null_keys: bool = True, at_close: bool = False
) -> DataFrame:
    """Per (seller, reporting month): pairs of a valid line and a fresh listing sharing a SKU."""
    lines = _lines_per_seller_sku(tables, months, match_null_keys, at_close).alias("l")
    listings = _listings_per_sku(tables, months, match_null_keys).alias("f")
    sku_match = F.col("l.sku").eqNullSafe(F.col("f.sku")) if match_null_keys else F.col("l.sku") == F.col("f.sku")
    return (
        lines.join(listings, sku_match & (F.col("l.report_index") == F.col("f.report_index")), "inner")
        .groupBy(F.col("l.seller_id").alias("seller_id"), F.col("l.report_index").alias("report_index"))
        .agg(F.sum(F.col("l.lines") * F.col("f.listings")).alias("pairs"))
    )


def _manager_months(spark, managers: Sequence[str], months: Sequence[date]) -> DataFrame:
    rows = [(m, month) for month in sorted(set(months)) for m in managers]
    return spark.createDataFrame(rows, "manager string, report_month date")


def fresh_listing_sales_by_month(
    tables: Marketplace,
    months: Sequence[date],
    managers: Sequence[str],
    match_null_keys: bool = True,
    at_close: bool = False,
) -> DataFrame:
    """Per (reporting month, listed manager): fresh-listing sales, zeros included."""
    shops = (
        managed_shops(tables.shops, tables.managers, managers)
        .groupBy("seller_id", "manager")
        .agg(F.count(F.lit(1)).alias("shops"))
    )
    pairs = fresh_pairs_per_seller(tables, months, match_null_keys, at_close)
    totals = (
        pairs.join(shops, on="seller_id", how="inner")
        .groupBy("manager", month_of_index(F.col("report_index")).alias("report_month"))
        .agg(F.sum(F.col("pairs") * F.col("shops")).alias("fresh_sales"))
    )
    grid = _manager_months(tables.shops.sparkSession, managers, months)
    return grid.join(totals, on=["manager", "report_month"], how="left").select(
        "report_month", "manager", F.coalesce("fresh_sales", F.lit(0)).cast("bigint").alias("fresh_sales")
    )


def fresh_listing_sales(tables: Marketplace, params: ReportParams, match_null_keys: bool = True) -> DataFrame:
    """Fresh-listing sales per listed manager for the reporting month of ``params``."""
    return fresh_listing_sales_by_month(tables, [params.month], params.managers, match_null_keys).select(
        "manager", "fresh_sales"
    )


def fresh_sales_row(tables: Marketplace, params: ReportParams) -> DataFrame:
    """Fresh-listing sales as one row with a column per listed manager, in list order."""
    return pivot_managers(fresh_listing_sales(tables, params), params.managers, "fresh_sales")


def kpi_sheet_rows(tables: Marketplace, months: Sequence[date], managers: Sequence[str]) -> DataFrame:
    """The KPIs in the monthly report's sheet layout: one row per reporting month with a
    fresh-listing sales column per listed manager, in list order, and the order count."""
    fresh = fresh_listing_sales_by_month(tables, months, managers)
    per_month = fresh.groupBy("report_month").pivot("manager", list(managers)).agg(F.sum("fresh_sales")).fillna(0)
    counts = order_counts(tables.order_lines, months)
    return per_month.join(counts, on="report_month", how="inner").select(
        "report_month", *[F.col(f"`{m}`").cast("bigint").alias(m) for m in managers], "order_count"
    )


def fresh_sales_by_shop(tables: Marketplace, params: ReportParams) -> DataFrame:
    """Fresh-listing sales of each managed shop (its seller's pairs), zeros included.

    Summed over a manager's shops this gives the manager's fresh-listing sales.
    """
    pairs = fresh_pairs_per_seller(tables, [params.month]).select("seller_id", "pairs")
    managed = managed_shops(tables.shops, tables.managers, params.managers)
    return managed.join(pairs, on="seller_id", how="left").select(
        "shop_id", "manager", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("fresh_sales")
    )


def order_counts(order_lines: DataFrame, months: Sequence[date], at_close: bool = False) -> DataFrame:
    """Per reporting month: distinct non-null order numbers among its valid lines, 0 if none.

    With ``at_close`` only lines that had landed when the month closed count.
    """
    keys, _ = report_scope(months)
    lines = valid_order_lines(prune_order_months(order_lines, months))
    counted = (
        (lines.where(_landed_by_close(sale_index())) if at_close else lines)
        .where(F.col("order_number").isNotNull())
        .select("order_number", sale_index().alias("idx"))
        .where(F.col("idx").isin(keys))
        .groupBy("idx")
        .agg(distinct_count("order_number").alias("order_count"))
        .select(month_of_index(F.col("idx")).alias("report_month"), "order_count")
    )
    spark = order_lines.sparkSession
    grid = spark.createDataFrame([(m,) for m in sorted(set(months))], "report_month date")
    return grid.join(counted, on="report_month", how="left").select(
        "report_month", F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count")
    )


def monthly_order_count(tables: Marketplace, params: ReportParams) -> DataFrame:
    """Distinct valid orders of the reporting month, all sellers, managed or not."""
    return order_counts(tables.order_lines, [params.month])


def kpi_rows(
    tables: Marketplace, months: Sequence[date], managers: Sequence[str], at_close: bool = False
) -> DataFrame:
    """KPI history rows in long form: (report_month, metric, manager, value).

    With ``at_close`` each month's values are those of its close, without lines that landed later.
    """
    fresh = fresh_listing_sales_by_month(tables, months, managers, at_close=at_close).select(
        "report_month", F.lit("fresh_listing_sales").alias("metric"), "manager", F.col("fresh_sales").alias("value")
    )
    orders = order_counts(tables.order_lines, months, at_close).select(
        "report_month",
        F.lit("order_count").alias("metric"),
        F.lit(None).cast("string").alias("manager"),
        F.col("order_count").alias("value"),
    )
    return fresh.unionByName(orders)


def attribute_sales(tables: Marketplace, params: ReportParams) -> DataFrame:
    """Each valid line of the two months, once per managed shop of its seller, with the
    shop and its manager; a line whose seller has none keeps one row with nulls."""
    keys, scope = report_scope([params.month])
    lines = (
        valid_order_lines(_order_lines(tables, [params.month]))
        .where(sale_index().isin(scope))
        .select("line_id", "order_number", "sku", "seller_id", "gmv")
    )
    shops = managed_shops(tables.shops, tables.managers, params.managers).select("seller_id", "shop_id", "manager")
    return left_join_skipping_null_keys(lines, shops, "seller_id").select(
        "line_id", "order_number", "sku", "seller_id", "gmv", "shop_id", "manager"
    )


def match_fresh_listings(tables: Marketplace, params: ReportParams) -> DataFrame:
    """Each valid line of the two months with the number of listings created in those
    months that carry its SKU (a null SKU matching a null SKU)."""
    keys, scope = report_scope([params.month])
    lines = valid_order_lines(_order_lines(tables, [params.month])).where(sale_index().isin(scope)).select(
        "line_id", "sku"
    )
    listings = (
        online_listings(tables.products)
        .where(_created_index().isin(scope))
        .groupBy("sku")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Lines without a SKU all match the same group, the fresh listings without a SKU; its
    # size is a single number, added after the join.
    null_matches = listings.where(F.col("sku").isNull()).agg(F.max("n")).scalar()
    matched = left_join_skipping_null_keys(lines, listings.where(F.col("sku").isNotNull()), "sku")
    count = F.when(F.col("sku").isNull(), null_matches).otherwise(F.col("n"))
    return matched.select("line_id", "sku", F.coalesce(count, F.lit(0)).cast("bigint").alias("fresh_matches"))


def order_size_distribution(tables: Marketplace, params: ReportParams) -> DataFrame:
    """Valid orders of the reporting month counted by their number of valid lines."""
    keys, _ = report_scope([params.month])
    sizes = (
        valid_order_lines(prune_order_months(tables.order_lines, [params.month]))
        .where(F.col("order_number").isNotNull())
        .where(sale_index().isin(keys))
        .groupBy("order_number")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return sizes.groupBy("lines").agg(F.count(F.lit(1)).alias("orders")).select(
        F.col("lines").cast("bigint"), F.col("orders").cast("bigint")
    )


_TWO_MONTHS = f"{month_index_of('ordered_at')} IN ({P_INDEX}, {M_INDEX})"
_FRESH_LISTINGS = f"{ONLINE} AND {month_index_of('created_at')} IN ({P_INDEX}, {M_INDEX})"

FRESH_LISTING_SALES_SQL = f"""
WITH {MANAGED_SHOPS_CTE},
lines AS (SELECT seller_id, sku FROM order_lines WHERE {VALID_LINE} AND {_TWO_MONTHS}),
fresh AS (SELECT sku FROM products WHERE {_FRESH_LISTINGS}),
names(manager) AS (VALUES ('Inès'), ('Zoé'), ('Gaël')),
triples AS (
    SELECT m.manager FROM lines l
    JOIN managed m ON l.seller_id = m.seller_id
    JOIN fresh f ON l.sku IS NOT DISTINCT FROM f.sku
)
SELECT n.manager, CAST(count(t.manager) AS BIGINT) AS fresh_sales
FROM names n LEFT JOIN triples t ON t.manager = n.manager
GROUP BY n.manager
"""

FRESH_LISTING_SALES_STRICT_SQL = FRESH_LISTING_SALES_SQL.replace("l.sku IS NOT DISTINCT FROM f.sku", "l.sku = f.sku")

FRESH_SALES_BY_SHOP_SQL = f"""
WITH {MANAGED_SHOPS_CTE},
lines AS (SELECT seller_id, sku FROM order_lines WHERE {VALID_LINE} AND {_TWO_MONTHS}),
fresh AS (SELECT sku FROM products WHERE {_FRESH_LISTINGS}),
pairs AS (
    SELECT l.seller_id, count(*) AS n FROM lines l JOIN fresh f ON l.sku IS NOT DISTINCT FROM f.sku
    GROUP BY l.seller_id
)
SELECT m.shop_id, m.manager, CAST(coalesce(p.n, 0) AS BIGINT) AS fresh_sales
FROM managed m LEFT JOIN pairs p ON m.seller_id = p.seller_id
"""

MONTHLY_ORDER_COUNT_SQL = f"""
SELECT DATE '2018-03-01' AS report_month, CAST(count(DISTINCT order_number) AS BIGINT) AS order_count
FROM order_lines
WHERE {VALID_LINE} AND {year_of('ordered_at')} = 2018 AND {month_of('ordered_at')} = 3
"""

ATTRIBUTE_SALES_SQL = f"""
WITH {MANAGED_SHOPS_CTE}
SELECT l.line_id, l.order_number, l.sku, l.seller_id, l.gmv, m.shop_id, m.manager
FROM order_lines l LEFT JOIN managed m ON l.seller_id = m.seller_id
WHERE {VALID_LINE.replace('order_status', 'l.order_status').replace('line_status', 'l.line_status')}
  AND {month_index_of('l.ordered_at')} IN ({P_INDEX}, {M_INDEX})
"""

MATCH_FRESH_LISTINGS_SQL = f"""
WITH fresh AS (SELECT sku, count(*) AS n FROM products WHERE {_FRESH_LISTINGS} GROUP BY sku)
SELECT l.line_id, l.sku, CAST(coalesce(f.n, 0) AS BIGINT) AS fresh_matches
FROM order_lines l LEFT JOIN fresh f ON l.sku IS NOT DISTINCT FROM f.sku
WHERE {VALID_LINE.replace('order_status', 'l.order_status').replace('line_status', 'l.line_status')}
  AND {month_index_of('l.ordered_at')} IN ({P_INDEX}, {M_INDEX})
"""

ORDER_SIZE_DISTRIBUTION_SQL = f"""
WITH sizes AS (
    SELECT order_number, count(*) AS lines FROM order_lines
    WHERE {VALID_LINE} AND order_number IS NOT NULL AND {month_index_of('ordered_at')} = {M_INDEX}
    GROUP BY order_number
)
SELECT CAST(lines AS BIGINT) AS lines, CAST(count(*) AS BIGINT) AS orders FROM sizes GROUP BY lines
"""

MONTHLY_KPIS_SQL = f"""
WITH {MANAGED_SHOPS_CTE},
months AS (SELECT (2016 * 12 + i) AS idx FROM range(0, 27) t(i)),
lines AS (SELECT seller_id, sku, {month_index_of('ordered_at')} AS idx FROM order_lines WHERE {VALID_LINE}),
fresh AS (SELECT sku, {month_index_of('created_at')} AS idx FROM products WHERE {ONLINE} AND created_at IS NOT NULL),
names(manager) AS (VALUES ('Inès'), ('Zoé'), ('Gaël')),
triples AS (
    SELECT mo.idx, m.manager
    FROM months mo
    JOIN lines l ON l.idx IN (mo.idx - 1, mo.idx)
    JOIN managed m ON l.seller_id = m.seller_id
    JOIN fresh f ON l.sku IS NOT DISTINCT FROM f.sku AND f.idx IN (mo.idx - 1, mo.idx)
),
fresh_rows AS (
    SELECT mo.idx, n.manager, count(t.manager) AS value
    FROM months mo CROSS JOIN names n
    LEFT JOIN triples t ON t.idx = mo.idx AND t.manager = n.manager
    GROUP BY mo.idx, n.manager
),
order_rows AS (
    SELECT mo.idx, count(DISTINCT l.order_number) AS value
    FROM months mo LEFT JOIN (
        SELECT order_number, {month_index_of('ordered_at')} AS idx FROM order_lines WHERE {VALID_LINE}
    ) l ON l.idx = mo.idx
    GROUP BY mo.idx
)
SELECT make_date(CAST(idx // 12 AS INTEGER), CAST(idx % 12 + 1 AS INTEGER), 1) AS report_month,
       'fresh_listing_sales' AS metric, manager, CAST(value AS BIGINT) AS value FROM fresh_rows
UNION ALL
SELECT make_date(CAST(idx // 12 AS INTEGER), CAST(idx % 12 + 1 AS INTEGER), 1),
       'order_count', NULL, CAST(value AS BIGINT) FROM order_rows
"""

PUBLISH_KPI_HISTORY_SQL = f"""
SELECT * FROM ({MONTHLY_KPIS_SQL})
WHERE report_month IN (DATE '2018-01-01', DATE '2018-02-01', DATE '2018-03-01')
"""

KPI_SHEET_ROWS_SQL = f"""
WITH k AS ({MONTHLY_KPIS_SQL})
SELECT report_month,
       max(value) FILTER (WHERE metric = 'fresh_listing_sales' AND manager = 'Inès') AS "Inès",
       max(value) FILTER (WHERE metric = 'fresh_listing_sales' AND manager = 'Zoé') AS "Zoé",
       max(value) FILTER (WHERE metric = 'fresh_listing_sales' AND manager = 'Gaël') AS "Gaël",
       max(value) FILTER (WHERE metric = 'order_count') AS order_count
FROM k GROUP BY report_month
"""
