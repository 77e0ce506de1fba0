"""Analytics over the whole order and listing history.

Every job here reads the full tables and aggregates before it joins or ranks, so the
rows that reach a window or a join are already one per seller-month, SKU block or
shop-month. Amounts are exact decimals parsed only on valid lines, where an
unparseable amount stops the job.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.parsing import parse_amount
from vitrine.functions.periods import close_timestamp, month_start, text_date
from vitrine.operators.aggregates import AMOUNT_SUM_TYPE
from vitrine.operators.filters import (
    is_valid_line,
    managed_shops,
    prune_order_months,
    online_listings,
    valid_order_lines,
)
from vitrine.operators.graph import connected_components
from vitrine.plans.params import ReportParams
from vitrine.plans.sql_fragments import (
    MANAGED_SHOPS_CTE,
    M_INDEX,
    ONLINE,
    P_INDEX,
    VALID_LINE,
    VALID_LINE_STATUS_LIST,
    amount_of,
    month_index_of,
    month_start_of,
)
from vitrine.sources.tables import Marketplace



def _zero() -> F.Column:
    return F.lit(0).cast(AMOUNT_SUM_TYPE)


def _amount_sum(column: str = "amount", type_: str = AMOUNT_SUM_TYPE) -> F.Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(type_)


def _seller_lines(tables: Marketplace, months=None) -> DataFrame:
    """Valid lines with a seller, their sale month and parsed amount (of ``months`` only
    when given and the lines are stored by order month)."""
    lines = tables.order_lines if months is None else prune_order_months(tables.order_lines, months)
    return (
        valid_order_lines(lines)
        .where(F.col("seller_id").isNotNull())
        .select(
            "seller_id",
            "order_number",
            month_start(F.col("ordered_at")).alias("sale_month"),
            parse_amount(F.col("gmv")).alias("amount"),
        )
    )


def seller_month_totals(tables: Marketplace) -> DataFrame:
    """GMV per (seller, sale month) over the history, months with lines only."""
    return _seller_lines(tables).groupBy("seller_id", "sale_month").agg(_amount_sum().alias("gmv"))


def seller_monthly_gmv(tables: Marketplace) -> DataFrame:
    """GMV, line rows and distinct orders per (seller, sale month)."""
    return _seller_lines(tables).groupBy("seller_id", "sale_month").agg(
        _amount_sum().alias("gmv"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_number").alias("orders"),
    )


def daily_gmv(tables: Marketplace) -> DataFrame:
    """Marketplace-wide valid lines, distinct orders and GMV per order day."""
    lines = valid_order_lines(tables.order_lines).select(
        text_date(F.col("ordered_at")).alias("sale_date"),
        "order_number",
        parse_amount(F.col("gmv")).alias("amount"),
    )
    return lines.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_number").alias("orders"),
        _amount_sum().alias("gmv"),
    )


def manager_monthly_gmv(tables: Marketplace, params: ReportParams) -> DataFrame:
    """GMV credited to each listed manager per month, once per managed shop of the seller.

    Lines are first summed per (seller, month), so the join to shops sees one row per
    seller-month however many lines a large seller has.
    """
    per_seller = _seller_lines(tables).groupBy("seller_id", "sale_month").agg(
        _amount_sum().alias("gmv"), F.count(F.lit(1)).alias("lines")
    )
    shops = managed_shops(tables.shops, tables.managers, params.managers).select("seller_id", "shop_id", "manager")
    return (
        per_seller.join(shops, on="seller_id", how="inner")
        .groupBy("manager", "sale_month")
        .agg(
            F.sum("gmv").cast(AMOUNT_SUM_TYPE).alias("gmv"),
            F.sum("lines").cast("bigint").alias("credits"),
            F.count_distinct("shop_id").alias("shops"),
        )
    )


def top_sellers_by_gmv(tables: Marketplace, top: int = 10) -> DataFrame:
    """The ``top`` highest-GMV sellers of every month, sellers tied at the boundary kept.

    The rank filter lets Spark keep only the leading rows of each month before the
    window's shuffle.
    """
    ranked = seller_month_totals(tables).withColumn(
        "rank", F.rank().over(Window.partitionBy("sale_month").orderBy(F.col("gmv").desc()))
    )
    return ranked.where(F.col("rank") <= top).select("sale_month", "seller_id", "gmv", F.col("rank").cast("int"))


def seller_month_over_month(tables: Marketplace, params: ReportParams) -> DataFrame:
    """Per seller: GMV of the month against the month before, with change and growth."""
    months = [params.previous, params.month]
    lines = _seller_lines(tables, months).where(F.col("sale_month").isin(months))
    totals = lines.groupBy("seller_id").agg(
        F.coalesce(F.sum(F.when(F.col("sale_month") == F.lit(params.previous), F.col("amount"))), _zero())
        .cast(AMOUNT_SUM_TYPE)
        .alias("gmv_prev"),
        F.coalesce(F.sum(F.when(F.col("sale_month") == F.lit(params.month), F.col("amount"))), _zero())
        .cast(AMOUNT_SUM_TYPE)
        .alias("gmv_m"),
    )
    change = (F.col("gmv_m") - F.col("gmv_prev")).cast("decimal(29,2)")
    growth = F.when(F.col("gmv_prev") == 0, F.lit(None)).otherwise(
        F.col("change").cast("double") / F.col("gmv_prev").cast("double")
    )
    return totals.withColumn("change", change).withColumn("growth", growth.cast("double"))


def _share_of_total(part: str) -> F.Column:
    return F.when(F.col("gmv") == 0, F.lit(None)).otherwise(F.col(part).cast("double") / F.col("gmv").cast("double"))


def gmv_concentration(tables: Marketplace, top: int = 10) -> DataFrame:
    """Per month: sellers, total GMV and the shares of the top seller and the top ``top``."""
    totals = seller_month_totals(tables)
    ordered = Window.partitionBy("sale_month").orderBy(F.col("gmv").desc())
    leaders = (
        totals.withColumn("_row", F.row_number().over(ordered))
        .where(F.col("_row") <= top)
        .groupBy("sale_month")
        .agg(F.max("gmv").alias("top_gmv"), F.sum("gmv").alias("top_ten_gmv"))
    )
    month = totals.groupBy("sale_month").agg(
        F.count(F.lit(1)).alias("sellers"), F.sum("gmv").cast("decimal(38,2)").alias("gmv")
    )
    return month.join(leaders, on="sale_month", how="inner").select(
        "sale_month",
        "sellers",
        "gmv",
        _share_of_total("top_gmv").cast("double").alias("top_seller_share"),
        _share_of_total("top_ten_gmv").cast("double").alias("top_ten_share"),
    )


def gmv_anomalies(tables: Marketplace, first_month: date = date(2016, 4, 1), factor: int = 3) -> DataFrame:
    """Seller-months whose GMV exceeds ``factor`` times the mean of the seller's three
    previous calendar months (months without lines count as 0, the mean must be above 0).

    A range frame over month numbers covers calendar gaps without filling them in.
    """
    totals = seller_month_totals(tables).withColumn(
        "_idx", F.year("sale_month") * 12 + F.month("sale_month") - 1
    )
    previous_three = Window.partitionBy("seller_id").orderBy("_idx").rangeBetween(-3, -1)
    with_history = totals.withColumn("_prior", F.coalesce(F.sum("gmv").over(previous_three), _zero()))
    flagged = with_history.where(
        (F.col("sale_month") >= F.lit(first_month))
        & (F.col("_prior") > 0)
        & (F.col("gmv") * 3 > F.col("_prior") * factor)
    )
    trailing = F.col("_prior").cast("double") / F.lit(3.0)
    return flagged.select(
        "seller_id",
        "sale_month",
        F.col("gmv").cast(AMOUNT_SUM_TYPE).alias("gmv"),
        trailing.alias("trailing_mean"),
        (F.col("gmv").cast("double") / trailing).alias("ratio"),
    )


def listing_status_mix(tables: Marketplace) -> DataFrame:
    """Listings created per month and stored status, and how many carry a SKU."""
    return (
        tables.products.where(F.col("created_at").isNotNull())
        .select(month_start(F.col("created_at")).alias("created_month"), "status", "sku")
        .groupBy("created_month", "status")
        .agg(F.count(F.lit(1)).alias("listings"), F.count("sku").alias("with_sku"))
    )


def flag_sold_within(tables: Marketplace, window_days: int = 60) -> DataFrame:
    """Online listings with a SKU and a creation date, each flagged ``sold`` when some
    valid line has its SKU and an order date from the listing's date through
    ``window_days`` days later.

    Days are cut into blocks of ``window_days + 1``. A listing's window [d, d + window_days]
    lies in d's block and the next, so it sold when the last sale of its own block is on or
    after d, or the first sale of the next block is on or before d + window_days. Each sale
    counts for its own block and for the one before, so both days come from one aggregate
    per (SKU, block), and no listing is ever compared with each sale of its SKU.
    """
    block_days = window_days + 1
    sales = (
        valid_order_lines(tables.order_lines)
        .where(F.col("sku").isNotNull())
        .select("sku", F.unix_date(text_date(F.col("ordered_at"))).alias("day"))
        .withColumn("sale_block", F.floor(F.col("day") / block_days))
        .withColumn("block", F.explode(F.array("sale_block", F.col("sale_block") - 1)))
        .groupBy("sku", "block")
        .agg(
            F.max(F.when(F.col("block") == F.col("sale_block"), F.col("day"))).alias("own_last"),
            F.min(F.when(F.col("block") < F.col("sale_block"), F.col("day"))).alias("next_first"),
        )
    )
    listings = (
        online_listings(tables.products)
        .where(F.col("sku").isNotNull() & F.col("created_at").isNotNull())
        .select(
            "product_id",
            "shop_id",
            "sku",
            "created_at",
            "price",
            month_start(F.col("created_at")).alias("created_month"),
            text_date(F.col("created_at")).alias("created_day"),
        )
        .withColumn("day", F.unix_date("created_day"))
        .withColumn("block", F.floor(F.col("day") / block_days))
    )
    sold = (F.col("own_last") >= F.col("day")) | (F.col("next_first") <= F.col("day") + window_days)
    return (
        listings.join(sales, on=["sku", "block"], how="left")
        .withColumn("sold", F.coalesce(sold, F.lit(False)))
        .drop("own_last", "next_first", "block", "day")
    )


def listing_sell_through(tables: Marketplace, window_days: int = 60) -> DataFrame:
    """Per creation month: the share of new online listings whose SKU had a valid sale
    between the listing's date and ``window_days`` days later."""
    return (
        flag_sold_within(tables, window_days)
        .groupBy("created_month")
        .agg(F.count(F.lit(1)).alias("listings"), F.count(F.when(F.col("sold"), 1)).alias("sold_60d"))
        .withColumn("sell_through", F.col("sold_60d").cast("double") / F.col("listings").cast("double"))
    )


def shop_cohorts(tables: Marketplace, last_month: date) -> DataFrame:
    """Shops grouped by the month of their first online listing, and how many of each
    cohort list again in each later month up to ``last_month`` (zeros included)."""
    online = (
        online_listings(tables.products)
        .join(tables.shops.select("shop_id"), on="shop_id", how="left_semi")
        .select("shop_id", "created_at")
    )
    cohorts = (
        online.groupBy("shop_id")
        .agg(F.min("created_at").alias("first_at"))
        .where(F.col("first_at").isNotNull())
        .select("shop_id", month_start(F.col("first_at")).alias("cohort_month"))
    )
    active = (
        online.where(F.col("created_at").isNotNull())
        .select("shop_id", month_start(F.col("created_at")).alias("activity_month"))
        .distinct()
    )
    counts = (
        active.join(cohorts, on="shop_id", how="inner")
        .where(F.col("activity_month") >= F.col("cohort_month"))
        .groupBy("cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("listing_shops"))
    )
    grid = (
        cohorts.groupBy("cohort_month")
        .agg(F.count(F.lit(1)).alias("cohort_shops"))
        .where(F.col("cohort_month") <= F.lit(last_month))
        .withColumn(
            "activity_month",
            F.explode(F.sequence(F.col("cohort_month"), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))),
        )
    )
    return grid.join(counts, on=["cohort_month", "activity_month"], how="left").select(
        "cohort_month",
        "activity_month",
        "cohort_shops",
        F.coalesce("listing_shops", F.lit(0)).cast("bigint").alias("listing_shops"),
    )


def time_to_first_sale(tables: Marketplace) -> DataFrame:
    """Per shop with an online listing: its first listing, the first valid sale by its
    seller of one of its listings' SKUs, and the days between the two dates."""
    online = online_listings(tables.products).join(
        tables.shops.select("shop_id", "seller_id"), on="shop_id", how="inner"
    )
    first = online.groupBy("shop_id").agg(F.min("created_at").alias("first_listed_at"))
    shop_skus = online.where(F.col("sku").isNotNull()).select("shop_id", "seller_id", "sku").distinct()
    first_sales = (
        valid_order_lines(tables.order_lines)
        .where(F.col("sku").isNotNull() & F.col("seller_id").isNotNull())
        .groupBy("seller_id", "sku")
        .agg(F.min("ordered_at").alias("first_at"))
    )
    per_shop = (
        shop_skus.join(first_sales, on=["seller_id", "sku"], how="inner")
        .groupBy("shop_id")
        .agg(F.min("first_at").alias("first_sale_at"))
    )
    days = F.datediff(text_date(F.col("first_sale_at")), text_date(F.col("first_listed_at")))
    return first.join(per_shop, on="shop_id", how="left").select(
        "shop_id", "first_listed_at", "first_sale_at", days.cast("int").alias("days_to_first_sale")
    )


def late_arrivals_by_month(tables: Marketplace) -> DataFrame:
    """Per sale month: lines, lines landed after the month's report closed, and how many
    of those late lines are valid, with their GMV."""
    month = month_start(F.col("ordered_at"))
    lines = tables.order_lines.select(
        month.alias("sale_month"),
        (F.col("synced_at") >= close_timestamp(month)).alias("late"),
        is_valid_line().alias("valid"),
        "gmv",
    )
    late_valid = F.col("late") & F.col("valid")
    return lines.groupBy("sale_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("late"), 1)).alias("late_lines"),
        F.count(F.when(late_valid, 1)).alias("late_valid_lines"),
        F.coalesce(F.sum(F.when(late_valid, parse_amount(F.col("gmv")))), _zero())
        .cast(AMOUNT_SUM_TYPE)
        .alias("late_valid_gmv"),
    )


def restated_months(tables: Marketplace) -> DataFrame:
    """Per sale month: distinct valid orders known when the month closed, finally, and
    whether the published count was changed by late lines.

    An order counted at close is one with a valid line landed before the close, so
    each order is reduced to its first landing time before the month is counted.
    """
    month = month_start(F.col("ordered_at"))
    orders = (
        valid_order_lines(tables.order_lines)
        .select(month.alias("sale_month"), "order_number", "synced_at")
        .groupBy("sale_month", "order_number")
        .agg(F.min("synced_at").alias("first_synced"))
    )
    # Lines without an order number keep their month in the result but count no order.
    closed = F.col("first_synced") < close_timestamp(F.col("sale_month"))
    counts = orders.groupBy("sale_month").agg(
        F.count(F.when(closed, F.col("order_number"))).alias("closed_count"),
        F.count("order_number").alias("final_count"),
    )
    return counts.withColumn("restated", F.col("closed_count") != F.col("final_count"))


def linked_shop_groups(tables: Marketplace) -> DataFrame:
    """Shops run by the same people: connected components of shops linked by a shared
    owning seller or by a shared listing creator. ``group_id`` is the group's smallest
    ``shop_id``; a shop without links is a group of one.

    Sellers and creators become nodes of their own, so a creator active in many shops
    adds one edge per shop instead of one per pair of shops.
    """
    shops = tables.shops.select("shop_id", "seller_id")
    owners = shops.where(F.col("seller_id").isNotNull()).select(
        F.concat(F.lit("s:"), "shop_id").alias("src"), F.concat(F.lit("o:"), "seller_id").alias("dst")
    )
    creators = (
        tables.products.where(F.col("created_by").isNotNull() & F.col("shop_id").isNotNull())
        .join(shops.select("shop_id"), on="shop_id", how="left_semi")
        .select(F.concat(F.lit("s:"), "shop_id").alias("src"), F.concat(F.lit("c:"), "created_by").alias("dst"))
    )
    components = connected_components(owners.unionByName(creators))
    members = components.where(F.col("node").startswith("s:")).select(
        F.expr("substring(node, 3)").alias("shop_id"), "component"
    )
    groups = members.groupBy("component").agg(
        F.min("shop_id").alias("group_id"), F.count(F.lit(1)).alias("group_size")
    )
    grouped = members.join(groups, on="component", how="inner").select("shop_id", "group_id", "group_size")
    return shops.select("shop_id").join(grouped, on="shop_id", how="left").select(
        "shop_id",
        F.coalesce("group_id", "shop_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
    )


_SALE_MONTH = month_start_of("ordered_at")
_AMOUNT = amount_of("gmv")

SELLER_MONTHLY_GMV_SQL = f"""
SELECT seller_id, {_SALE_MONTH} AS sale_month,
       CAST(coalesce(sum({_AMOUNT}), 0) AS DECIMAL(28,2)) AS gmv,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT order_number) AS BIGINT) AS orders
FROM order_lines WHERE {VALID_LINE} AND seller_id IS NOT NULL
GROUP BY ALL
"""

DAILY_GMV_SQL = f"""
SELECT CAST(substr(ordered_at, 1, 10) AS DATE) AS sale_date, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT order_number) AS BIGINT) AS orders,
       CAST(coalesce(sum({_AMOUNT}), 0) AS DECIMAL(28,2)) AS gmv
FROM order_lines WHERE {VALID_LINE}
GROUP BY ALL
"""

MANAGER_MONTHLY_GMV_SQL = f"""
WITH {MANAGED_SHOPS_CTE}
SELECT m.manager, {month_start_of('l.ordered_at')} AS sale_month,
       CAST(coalesce(sum({amount_of('l.gmv')}), 0) AS DECIMAL(28,2)) AS gmv,
       CAST(count(*) AS BIGINT) AS credits, CAST(count(DISTINCT m.shop_id) AS BIGINT) AS shops
FROM order_lines l JOIN managed m ON l.seller_id = m.seller_id
WHERE l.order_status = 'paid' AND l.line_status IN ({VALID_LINE_STATUS_LIST})
GROUP BY ALL
"""

_SELLER_MONTHS = f"""seller_months AS (
    SELECT seller_id, {_SALE_MONTH} AS sale_month, coalesce(sum({_AMOUNT}), 0) AS gmv
    FROM order_lines WHERE {VALID_LINE} AND seller_id IS NOT NULL GROUP BY ALL
)"""

TOP_SELLERS_BY_GMV_SQL = f"""
WITH {_SELLER_MONTHS},
ranked AS (SELECT *, rank() OVER (PARTITION BY sale_month ORDER BY gmv DESC) AS rnk FROM seller_months)
SELECT sale_month, seller_id, CAST(gmv AS DECIMAL(28,2)) AS gmv, CAST(rnk AS INTEGER) AS rank
FROM ranked WHERE rnk <= 10
"""

SELLER_MONTH_OVER_MONTH_SQL = f"""
WITH t AS (
    SELECT seller_id,
           CAST(coalesce(sum({_AMOUNT}) FILTER (WHERE {month_index_of('ordered_at')} = {P_INDEX}), 0) AS DECIMAL(28,2)) AS gmv_prev,
           CAST(coalesce(sum({_AMOUNT}) FILTER (WHERE {month_index_of('ordered_at')} = {M_INDEX}), 0) AS DECIMAL(28,2)) AS gmv_m
    FROM order_lines
    WHERE {VALID_LINE} AND seller_id IS NOT NULL AND {month_index_of('ordered_at')} IN ({P_INDEX}, {M_INDEX})
    GROUP BY seller_id
)
SELECT seller_id, gmv_prev, gmv_m, CAST(gmv_m - gmv_prev AS DECIMAL(29,2)) AS change,
       CASE WHEN gmv_prev = 0 THEN NULL ELSE CAST(gmv_m - gmv_prev AS DOUBLE) / CAST(gmv_prev AS DOUBLE) END AS growth
FROM t
"""

GMV_CONCENTRATION_SQL = f"""
WITH {_SELLER_MONTHS},
ranked AS (SELECT *, row_number() OVER (PARTITION BY sale_month ORDER BY gmv DESC) AS rn FROM seller_months)
SELECT sale_month, CAST(count(*) AS BIGINT) AS sellers, CAST(sum(gmv) AS DECIMAL(38,2)) AS gmv,
       CASE WHEN sum(gmv) = 0 THEN NULL ELSE CAST(max(gmv) AS DOUBLE) / CAST(sum(gmv) AS DOUBLE) END AS top_seller_share,
       CASE WHEN sum(gmv) = 0 THEN NULL
            ELSE CAST(sum(gmv) FILTER (WHERE rn <= 10) AS DOUBLE) / CAST(sum(gmv) AS DOUBLE) END AS top_ten_share
FROM ranked GROUP BY sale_month
"""

GMV_ANOMALIES_SQL = f"""
WITH {_SELLER_MONTHS},
idx AS (SELECT *, year(sale_month) * 12 + month(sale_month) - 1 AS i FROM seller_months),
hist AS (
    SELECT a.seller_id, a.sale_month, a.gmv, coalesce(sum(b.gmv), 0) AS prior
    FROM idx a LEFT JOIN idx b ON a.seller_id = b.seller_id AND b.i BETWEEN a.i - 3 AND a.i - 1
    GROUP BY a.seller_id, a.sale_month, a.gmv
)
SELECT seller_id, sale_month, CAST(gmv AS DECIMAL(28,2)) AS gmv, CAST(prior AS DOUBLE) / 3.0 AS trailing_mean,
       CAST(gmv AS DOUBLE) / (CAST(prior AS DOUBLE) / 3.0) AS ratio
FROM hist WHERE sale_month >= DATE '2016-04-01' AND prior > 0 AND gmv > prior
"""

LISTING_STATUS_MIX_SQL = f"""
SELECT {month_start_of('created_at')} AS created_month, status, CAST(count(*) AS BIGINT) AS listings,
       CAST(count(sku) AS BIGINT) AS with_sku
FROM products WHERE created_at IS NOT NULL GROUP BY ALL
"""

LISTING_SELL_THROUGH_SQL = f"""
WITH l AS (
    SELECT sku, {month_start_of('created_at')} AS created_month, CAST(substr(created_at, 1, 10) AS DATE) AS d
    FROM products WHERE {ONLINE} AND sku IS NOT NULL AND created_at IS NOT NULL
),
s AS (
    SELECT DISTINCT sku, CAST(substr(ordered_at, 1, 10) AS DATE) AS d
    FROM order_lines WHERE {VALID_LINE} AND sku IS NOT NULL
),
flagged AS (
    SELECT l.created_month,
           EXISTS (SELECT 1 FROM s WHERE s.sku = l.sku AND s.d BETWEEN l.d AND l.d + INTERVAL 60 DAY) AS sold
    FROM l
)
SELECT created_month, CAST(count(*) AS BIGINT) AS listings, CAST(count(*) FILTER (WHERE sold) AS BIGINT) AS sold_60d,
       CAST(count(*) FILTER (WHERE sold) AS DOUBLE) / count(*) AS sell_through
FROM flagged GROUP BY created_month
"""

SHOP_COHORTS_SQL = f"""
WITH online AS (
    SELECT p.shop_id, p.created_at FROM products p JOIN shops s ON p.shop_id = s.shop_id WHERE p.{ONLINE}
),
cohorts AS (
    SELECT shop_id, {month_start_of('min(created_at)')} AS cohort_month FROM online
    GROUP BY shop_id HAVING min(created_at) IS NOT NULL
),
active AS (SELECT DISTINCT shop_id, {month_start_of('created_at')} AS activity_month FROM online WHERE created_at IS NOT NULL),
sizes AS (SELECT cohort_month, count(*) AS cohort_shops FROM cohorts GROUP BY cohort_month),
grid AS (
    SELECT s.cohort_month, CAST(g.activity_month AS DATE) AS activity_month, s.cohort_shops
    FROM sizes s, LATERAL generate_series(CAST(s.cohort_month AS TIMESTAMP), TIMESTAMP '2018-03-01', INTERVAL 1 MONTH) g(activity_month)
)
SELECT g.cohort_month, g.activity_month, CAST(g.cohort_shops AS BIGINT) AS cohort_shops,
       CAST(count(a.shop_id) AS BIGINT) AS listing_shops
FROM grid g
LEFT JOIN cohorts c ON c.cohort_month = g.cohort_month
LEFT JOIN active a ON a.shop_id = c.shop_id AND a.activity_month = g.activity_month
GROUP BY g.cohort_month, g.activity_month, g.cohort_shops
"""

TIME_TO_FIRST_SALE_SQL = f"""
WITH online AS (
    SELECT p.shop_id, s.seller_id, p.sku, p.created_at FROM products p JOIN shops s ON p.shop_id = s.shop_id
    WHERE p.{ONLINE}
),
firsts AS (SELECT shop_id, min(created_at) AS first_listed_at FROM online GROUP BY shop_id),
sales AS (
    SELECT o.shop_id, min(l.ordered_at) AS first_sale_at
    FROM (SELECT DISTINCT shop_id, seller_id, sku FROM online WHERE sku IS NOT NULL) o
    JOIN order_lines l ON l.seller_id = o.seller_id AND l.sku = o.sku
    WHERE l.order_status = 'paid' AND l.line_status IN ({VALID_LINE_STATUS_LIST})
    GROUP BY o.shop_id
)
SELECT f.shop_id, f.first_listed_at, s.first_sale_at,
       CAST(date_diff('day', CAST(substr(f.first_listed_at, 1, 10) AS DATE), CAST(substr(s.first_sale_at, 1, 10) AS DATE)) AS INTEGER)
           AS days_to_first_sale
FROM firsts f LEFT JOIN sales s ON f.shop_id = s.shop_id
"""

_CLOSE_EPOCH = "epoch(CAST({m} + INTERVAL 1 MONTH + INTERVAL 4 DAY AS TIMESTAMP))"

LATE_ARRIVALS_BY_MONTH_SQL = f"""
WITH t AS (
    SELECT {_SALE_MONTH} AS sale_month, gmv,
           epoch(synced_at) >= {_CLOSE_EPOCH.format(m=_SALE_MONTH)} AS late,
           coalesce({VALID_LINE}, false) AS valid
    FROM order_lines
)
SELECT sale_month, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_lines,
       CAST(count(*) FILTER (WHERE late AND valid) AS BIGINT) AS late_valid_lines,
       CAST(coalesce(sum(CASE WHEN late AND valid THEN {_AMOUNT} END), 0) AS DECIMAL(28,2)) AS late_valid_gmv
FROM t GROUP BY sale_month
"""

RESTATE_LATE_MONTHS_SQL = f"""
WITH v AS (
    SELECT {_SALE_MONTH} AS sale_month, order_number, synced_at FROM order_lines WHERE {VALID_LINE}
)
SELECT sale_month,
       CAST(count(DISTINCT order_number) FILTER (WHERE epoch(synced_at) < {_CLOSE_EPOCH.format(m='sale_month')}) AS BIGINT) AS closed_count,
       CAST(count(DISTINCT order_number) AS BIGINT) AS final_count,
       count(DISTINCT order_number) FILTER (WHERE epoch(synced_at) < {_CLOSE_EPOCH.format(m='sale_month')})
           <> count(DISTINCT order_number) AS restated
FROM v GROUP BY sale_month
"""

HEAVY_HITTER_SELLERS_SQL = f"""
WITH c AS (
    SELECT {_SALE_MONTH} AS sale_month, seller_id, count(*) AS n
    FROM order_lines WHERE {VALID_LINE} AND seller_id IS NOT NULL GROUP BY ALL
),
t AS (SELECT *, n / sum(n) OVER (PARTITION BY sale_month) AS share FROM c)
SELECT sale_month, seller_id, CAST(share AS DOUBLE) AS share FROM t WHERE share >= 0.05
"""


def seller_reactivation(tables: Marketplace, min_idle_months: int = 3) -> DataFrame:
    """Seller-months with valid sales after at least ``min_idle_months`` calendar months
    without any, with the length of the gap, for account managers to follow up.

    Sales are first reduced to one row per (seller, month), so the window over a seller's
    active months is bounded by the calendar however many lines the seller has.
    """
    active = (
        valid_order_lines(tables.order_lines)
        .where(F.col("seller_id").isNotNull())
        .select("seller_id", month_start(F.col("ordered_at")).alias("sale_month"))
        .distinct()
    )
    index = F.year("sale_month") * 12 + F.month("sale_month")
    previous = F.lag(index).over(Window.partitionBy("seller_id").orderBy("sale_month"))
    gaps = active.withColumn("idle_months", (index - previous - 1).cast("int"))
    return gaps.where(F.col("idle_months") >= min_idle_months).select("seller_id", "sale_month", "idle_months")


SELLER_REACTIVATION_SQL = f"""
WITH active AS (
    SELECT DISTINCT seller_id, {month_start_of('ordered_at')} AS sale_month
    FROM order_lines WHERE {VALID_LINE} AND seller_id IS NOT NULL
),
gaps AS (
    SELECT seller_id, sale_month,
           year(sale_month) * 12 + month(sale_month)
           - lag(year(sale_month) * 12 + month(sale_month)) OVER (PARTITION BY seller_id ORDER BY sale_month) - 1
           AS idle_months
    FROM active
)
SELECT seller_id, sale_month, CAST(idle_months AS INTEGER) AS idle_months FROM gaps WHERE idle_months >= 3
"""
