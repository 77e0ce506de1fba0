"""The shop scorecard: one row per managed shop and reporting month.

For each shop on a listed manager's portfolio it gives the first online listing (over
all time, later ones included), online listings with a SKU created in the month and in
the month before, and the GMV of the shop's seller in the month and over both months.
A seller owning several managed shops shows its full GMV on each of them.

The plan reads each fact table once: one aggregate over listings keyed by shop and one
over valid order lines keyed by seller, left-joined to the managed shops. A repeated
managed ``shop_id`` stops the job inside the same plan, before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.formatting import fill_display_nulls, format_amount, format_integer
from vitrine.functions.periods import text_month, text_year
from vitrine.operators.aggregates import (
    AMOUNT_SUM_TYPE,
    first_listing,
    listing_counts,
    listing_summary,
    seller_gmv,
)
from vitrine.operators.filters import managed_shops, online_listings, valid_order_lines
from vitrine.operators.ordering import with_position
from vitrine.plans.params import ReportParams
from vitrine.plans.sql_fragments import (
    MANAGED_SHOPS_CTE,
    M_INDEX,
    ONLINE,
    VALID_LINE,
    amount_of,
    month_index_of,
    month_of,
    year_of,
)
from vitrine.sources.tables import SHOP_COLUMNS, Marketplace

SCORECARD_COLUMNS = (
    *SHOP_COLUMNS,
    "manager",
    "first_listed_at",
    "first_month",
    "first_year",
    "listings_m",
    "listings_prev",
    "gmv_m",
    "gmv_2m",
)

DISPLAY_COLUMNS = (
    *SHOP_COLUMNS,
    "manager",
    "first_listed_at",
    "first_month",
    "first_year",
    "listings_m",
    "listings_prev",
    "gmv_m",
    "sold_2m",
    "gmv_2m",
)

# Display columns whose missing value is shown as 0 rather than as an empty field.
ZERO_FILLED_TEXT = ("slug", "pro_type", "display_name", "first_listed_at")


def fail_on_repeated_shop(managed: DataFrame) -> DataFrame:
    """``managed`` with a check that stops the job when a ``shop_id`` occurs twice.

    The check rides in the ``manager`` column, which every output keeps, so the
    optimizer cannot prune it; ``shop_id`` itself is left untouched so that its shuffle
    can serve the joins on ``shop_id`` that follow.
    """
    copies = F.count(F.lit(1)).over(Window.partitionBy("shop_id"))
    checked = F.when(
        copies > 1, F.raise_error(F.concat(F.lit("repeated managed shop_id: "), F.col("shop_id")))
    ).otherwise(F.col("manager"))
    return managed.withColumn("manager", checked)


def shop_scorecards(tables: Marketplace, report_months: Sequence[date], managers: Sequence[str]) -> DataFrame:
    """Scorecard rows for every month in ``report_months``, with a ``report_month`` column."""
    months = sorted(set(report_months))
    managed = fail_on_repeated_shop(managed_shops(tables.shops, tables.managers, managers))
    online = online_listings(tables.products)
    valid = valid_order_lines(tables.order_lines)

    if len(months) == 1:
        # One month: first listings and the month's counts come from a single pass.
        shops = managed.withColumn("report_month", F.lit(months[0])).join(
            listing_summary(online, months[0]), on=["shop_id", "report_month"], how="left"
        )
    else:
        shops = (
            managed.withColumn("report_month", F.explode(F.array(*[F.lit(m) for m in months])))
            .join(first_listing(online), on="shop_id", how="left")
            .join(listing_counts(online, months), on=["shop_id", "report_month"], how="left")
        )

    zero = F.lit(0).cast(AMOUNT_SUM_TYPE)
    scorecard = (
        shops.join(seller_gmv(valid, months), on=["seller_id", "report_month"], how="left")
        .select(
            "report_month",
            *SHOP_COLUMNS,
            "manager",
            "first_listed_at",
            text_month(F.col("first_listed_at")).alias("first_month"),
            text_year(F.col("first_listed_at")).alias("first_year"),
            F.coalesce("listings_m", F.lit(0)).cast("bigint").alias("listings_m"),
            F.coalesce("listings_prev", F.lit(0)).cast("bigint").alias("listings_prev"),
            F.coalesce("gmv_m", zero).cast(AMOUNT_SUM_TYPE).alias("gmv_m"),
            F.coalesce("gmv_2m", zero).cast(AMOUNT_SUM_TYPE).alias("gmv_2m"),
        )
    )
    return scorecard


def shop_scorecard(tables: Marketplace, params: ReportParams) -> DataFrame:
    """The scorecard of the reporting month of ``params``."""
    return shop_scorecards(tables, [params.month], params.managers).drop("report_month")


def scorecard_display(scorecard: DataFrame) -> DataFrame:
    """The scorecard as the 17 published text columns with its published ``position``.

    Rows are ranked by ``first_listed_at`` in binary text order, nulls last, ties by
    ``shop_id``. Amounts use a decimal comma; integers are plain digits; missing slug,
    pro type, display name and first listing show ``0``; other missing text is empty;
    the placeholder ``sold_2m`` is always empty.
    """
    text_columns = [
        fill_display_nulls(F.col(c), c in ZERO_FILLED_TEXT).alias(c)
        for c in (*SHOP_COLUMNS, "manager", "first_listed_at")
    ]
    display = scorecard.select(
        *text_columns,
        format_integer(F.col("first_month")).alias("first_month"),
        format_integer(F.col("first_year")).alias("first_year"),
        format_integer(F.col("listings_m")).alias("listings_m"),
        format_integer(F.col("listings_prev")).alias("listings_prev"),
        format_amount(F.col("gmv_m")).alias("gmv_m"),
        F.lit("").alias("sold_2m"),
        format_amount(F.col("gmv_2m")).alias("gmv_2m"),
        F.col("first_listed_at").alias("_sort_first"),
        F.col("shop_id").alias("_sort_shop"),
    )
    ranked = with_position(display, [F.col("_sort_first").asc_nulls_last(), F.col("_sort_shop").asc()])
    return ranked.select("position", *DISPLAY_COLUMNS)


def manager_portfolio(scorecard: DataFrame, managers: Sequence[str]) -> DataFrame:
    """Per listed manager: managed shops, shops listing and selling this month, new
    listings and GMV; a manager without shops shows zeros."""
    spark = scorecard.sparkSession
    names = spark.createDataFrame([(m,) for m in managers], "manager string")
    totals = scorecard.groupBy("manager").agg(
        F.count(F.lit(1)).alias("managed_shops"),
        F.count(F.when(F.col("listings_m") > 0, 1)).alias("listing_shops"),
        F.count(F.when(F.col("gmv_m") > 0, 1)).alias("selling_shops"),
        F.sum("listings_m").alias("listings_m"),
        F.sum("gmv_m").cast("decimal(38,2)").alias("gmv_m"),
    )
    return names.join(totals, on="manager", how="left").select(
        "manager",
        F.coalesce("managed_shops", F.lit(0)).cast("bigint").alias("managed_shops"),
        F.coalesce("listing_shops", F.lit(0)).cast("bigint").alias("listing_shops"),
        F.coalesce("selling_shops", F.lit(0)).cast("bigint").alias("selling_shops"),
        F.coalesce("listings_m", F.lit(0)).cast("bigint").alias("listings_m"),
        F.coalesce("gmv_m", F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)").alias("gmv_m"),
    )


def multi_shop_sellers(tables: Marketplace, params: ReportParams) -> DataFrame:
    """Sellers owning two or more managed shops, with the GMV the scorecard repeats.

    ``credited_gmv_m`` is the seller's month GMV times its number of managed shops: what
    the scorecard's ``gmv_m`` column adds up to over those shops.
    """
    managed = managed_shops(tables.shops, tables.managers, params.managers)
    owners = (
        managed.groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("shops"), F.count_distinct("manager").alias("managers"))
        .where(F.col("shops") >= 2)
    )
    gmv = seller_gmv(valid_order_lines(tables.order_lines), [params.month]).select("seller_id", "gmv_m")
    zero = F.lit(0).cast(AMOUNT_SUM_TYPE)
    return owners.join(gmv, on="seller_id", how="left").select(
        "seller_id",
        "shops",
        "managers",
        F.coalesce("gmv_m", zero).cast(AMOUNT_SUM_TYPE).alias("gmv_m"),
        (F.coalesce("gmv_m", zero) * F.col("shops")).cast("decimal(38,2)").alias("credited_gmv_m"),
    )


def shop_scorecard_sql(m_index: int = M_INDEX) -> str:
    """SQL of the scorecard for the month with month index ``m_index``."""
    return f"""
WITH {MANAGED_SHOPS_CTE},
listings AS (
    SELECT shop_id,
           min(created_at) AS first_listed_at,
           count(*) FILTER (WHERE sku IS NOT NULL AND {month_index_of('created_at')} = {m_index}) AS listings_m,
           count(*) FILTER (WHERE sku IS NOT NULL AND {month_index_of('created_at')} = {m_index - 1}) AS listings_prev
    FROM products WHERE {ONLINE} AND shop_id IS NOT NULL
    GROUP BY shop_id
),
sales AS (
    SELECT seller_id,
           sum({amount_of('gmv')}) FILTER (WHERE {month_index_of('ordered_at')} = {m_index}) AS gmv_m,
           sum({amount_of('gmv')}) FILTER (WHERE {month_index_of('ordered_at')} IN ({m_index - 1}, {m_index})) AS gmv_2m
    FROM order_lines WHERE {VALID_LINE} AND seller_id IS NOT NULL
    GROUP BY seller_id
)
SELECT m.shop_id, m.slug, m.shop_type, m.pro_type, m.commission_rate, m.display_name, m.seller_id,
       m.am_id, m.manager, l.first_listed_at,
       {month_of('l.first_listed_at')} AS first_month,
       {year_of('l.first_listed_at')} AS first_year,
       CAST(coalesce(l.listings_m, 0) AS BIGINT) AS listings_m,
       CAST(coalesce(l.listings_prev, 0) AS BIGINT) AS listings_prev,
       CAST(coalesce(s.gmv_m, 0) AS DECIMAL(28,2)) AS gmv_m,
       CAST(coalesce(s.gmv_2m, 0) AS DECIMAL(28,2)) AS gmv_2m
FROM managed m
LEFT JOIN listings l ON m.shop_id = l.shop_id
LEFT JOIN sales s ON m.seller_id = s.seller_id
"""


SHOP_SCORECARD_SQL = shop_scorecard_sql()

MANAGER_PORTFOLIO_SQL = f"""
WITH card AS ({SHOP_SCORECARD_SQL}),
names(manager) AS (VALUES ('Inès'), ('Zoé'), ('Gaël'))
SELECT n.manager,
       CAST(count(c.shop_id) AS BIGINT) AS managed_shops,
       CAST(count(c.shop_id) FILTER (WHERE c.listings_m > 0) AS BIGINT) AS listing_shops,
       CAST(count(c.shop_id) FILTER (WHERE c.gmv_m > 0) AS BIGINT) AS selling_shops,
       CAST(coalesce(sum(c.listings_m), 0) AS BIGINT) AS listings_m,
       CAST(coalesce(sum(c.gmv_m), 0) AS DECIMAL(38,2)) AS gmv_m
FROM names n LEFT JOIN card c ON c.manager = n.manager
GROUP BY n.manager
"""

MULTI_SHOP_SELLERS_SQL = f"""
WITH {MANAGED_SHOPS_CTE},
owners AS (
    SELECT seller_id, count(*) AS shops, count(DISTINCT manager) AS managers
    FROM managed GROUP BY seller_id HAVING count(*) >= 2
),
sales AS (
    SELECT seller_id, sum({amount_of('gmv')}) AS gmv_m
    FROM order_lines
    WHERE {VALID_LINE} AND seller_id IS NOT NULL AND {month_index_of('ordered_at')} = {M_INDEX}
    GROUP BY seller_id
)
SELECT o.seller_id, CAST(o.shops AS BIGINT) AS shops, CAST(o.managers AS BIGINT) AS managers,
       CAST(coalesce(s.gmv_m, 0) AS DECIMAL(28,2)) AS gmv_m,
       CAST(coalesce(s.gmv_m, 0) * o.shops AS DECIMAL(38,2)) AS credited_gmv_m
FROM owners o LEFT JOIN sales s ON o.seller_id = s.seller_id
"""

SCORECARD_DISPLAY_SQL = f"""
WITH card AS ({SHOP_SCORECARD_SQL}),
fmt AS (
    SELECT *,
           CASE WHEN gmv_m = 0 THEN '0'
                ELSE replace(regexp_replace(CAST(gmv_m AS VARCHAR), '(\\.[0-9])0$', '\\1'), '.', ',') END AS gmv_m_text,
           CASE WHEN gmv_2m = 0 THEN '0'
                ELSE replace(regexp_replace(CAST(gmv_2m AS VARCHAR), '(\\.[0-9])0$', '\\1'), '.', ',') END AS gmv_2m_text
    FROM card
)
SELECT CAST(row_number() OVER (ORDER BY first_listed_at ASC NULLS LAST, shop_id) AS INTEGER) AS position,
       coalesce(shop_id, '') AS shop_id, coalesce(slug, '0') AS slug, coalesce(shop_type, '') AS shop_type,
       coalesce(pro_type, '0') AS pro_type, coalesce(commission_rate, '') AS commission_rate,
       coalesce(display_name, '0') AS display_name, coalesce(seller_id, '') AS seller_id,
       coalesce(am_id, '') AS am_id, coalesce(manager, '') AS manager,
       coalesce(first_listed_at, '0') AS first_listed_at,
       CAST(coalesce(first_month, 0) AS VARCHAR) AS first_month,
       CAST(coalesce(first_year, 0) AS VARCHAR) AS first_year,
       CAST(listings_m AS VARCHAR) AS listings_m, CAST(listings_prev AS VARCHAR) AS listings_prev,
       gmv_m_text AS gmv_m, '' AS sold_2m, gmv_2m_text AS gmv_2m
FROM fmt
"""


def _months_sql(first_index: int, last_index: int) -> str:
    parts = [
        f"SELECT make_date({i // 12}, {i % 12 + 1}, 1) AS report_month, * FROM ({shop_scorecard_sql(i)})"
        for i in range(first_index, last_index + 1)
    ]
    return "\nUNION ALL\n".join(parts)


PUBLISH_MONTH_SQL = _months_sql(M_INDEX - 1, M_INDEX)

MONTHLY_SELLER_REPORT_SQL = _months_sql(M_INDEX, M_INDEX)

BACKFILL_MONTHLY_REPORTS_SQL = _months_sql(2016 * 12 + 1, M_INDEX)

WRITE_METRICS_SQL = f"""
WITH {MANAGED_SHOPS_CTE}
SELECT DATE '2018-03-01' AS report_month, CAST(count(*) AS BIGINT) AS rows_written,
       CAST(count(*) * 17 AS BIGINT) AS cells_written
FROM managed
"""

EXPORT_REPORT_SQL = SCORECARD_DISPLAY_SQL
