"""How sellers do: lines they lose, sellers that share their orders, and scores of their value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.parsing import parse_amount
from vitrine.functions.periods import month_start
from vitrine.operators.aggregates import AMOUNT_SUM_TYPE
from vitrine.operators.filters import managed_shops, valid_order_lines
from vitrine.operators.ordering import with_position
from vitrine.plans.sql_fragments import MANAGED_SHOPS_CTE, VALID_LINE, month_start_of
from vitrine.sources.storage import cut_lineage
from vitrine.sources.tables import Marketplace

#: Orders that were placed for good, those among them that were lost, and lost lines of the others.
PLACED_ORDERS = ("paid", "cancelled", "refunded")
LOST_ORDERS = ("cancelled", "refunded")
LOST_LINES = ("CANCELLED", "REFUNDED", "RETURNED")


def seller_cancellation_rate(tables: Marketplace) -> DataFrame:
    """Per seller and sale month: lines ordered, lines cancelled, refunded or returned, and their share.

    Each line id counts once. Orders that are pending or whose payment failed are left out.
    """
    lost = F.col("order_status").isin(*LOST_ORDERS) | F.coalesce(F.col("line_status").isin(*LOST_LINES), F.lit(False))
    return (
        tables.order_lines.where(F.col("seller_id").isNotNull() & F.col("order_status").isin(*PLACED_ORDERS))
        .select("line_id", "seller_id", month_start(F.col("ordered_at")).alias("sale_month"), lost.alias("lost"))
        .dropDuplicates(["line_id"])
        .groupBy("seller_id", "sale_month")
        .agg(F.count(F.lit(1)).alias("ordered_lines"), F.count_if("lost").alias("lost_lines"))
        .withColumn("loss_rate", F.col("lost_lines") / F.col("ordered_lines"))
    )


def sellers_bought_together(tables: Marketplace) -> DataFrame:
    """Pairs of sellers with orders in common, and how much more often they meet than by chance.

    lift is shared_orders over the number expected if sellers were spread over orders at random.
    """
    sold = valid_order_lines(tables.order_lines).where("order_number is not null and seller_id is not null")
    sold = sold.select("order_number", "seller_id").distinct()
    orders = sold.groupBy("seller_id").agg(F.count(F.lit(1)).alias("orders"))
    total = sold.agg(F.count_distinct("order_number").alias("n"))
    pairs = (
        sold.withColumnRenamed("seller_id", "seller_a")
        .join(sold.withColumnRenamed("seller_id", "seller_b"), "order_number")
        .where("seller_a < seller_b")
        .groupBy("seller_a", "seller_b")
        .agg(F.count(F.lit(1)).alias("shared_orders"))
    )
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        pairs.join(orders.toDF("seller_a", "orders_a"), "seller_a")
        .join(orders.toDF("seller_b", "orders_b"), "seller_b")
        .join(F.broadcast(total))  # a single row
        .select("seller_a", "seller_b", "shared_orders", "orders_a", "orders_b", (F.col("shared_orders") * F.col("n") / expected).alias("lift"))
    )


def seller_value_segments(tables: Marketplace, managers: Sequence[str], classes: int = 5) -> DataFrame:
    """Every seller with sales, scored from 1 to ``classes`` by last sale, orders and GMV.

    A score is 1 plus the whole part of ``classes`` times the share of sellers with a lower value,
    so equal values have equal scores. ``managed`` tells sellers that own a managed shop.
    """
    sold = valid_order_lines(tables.order_lines).where("seller_id is not null")
    owners = managed_shops(tables.shops, tables.managers, managers).select("seller_id").distinct().withColumn("managed", F.lit(True))
    sellers = cut_lineage(
        sold.groupBy("seller_id")
        .agg(
            F.max("ordered_at").alias("last_sale_at"),
            F.count_distinct("order_number").alias("orders"),
            F.coalesce(F.sum(parse_amount(F.col("gmv"))), F.lit(0)).cast(AMOUNT_SUM_TYPE).alias("gmv"),
        )
        .join(owners, "seller_id", "left")
    )
    count = sellers.count()

    def score(value: str) -> F.Column:
        # A value has at least count * k / classes lower ones if it exceeds the one at that position.
        places = [-(-count * k // classes) for k in range(1, classes)]
        placed = with_position(sellers.select("seller_id", value), [F.col(value), F.col("seller_id")])
        bounds = dict(placed.where(F.col("position").isin(places)).select("position", value).collect())
        return sum(((F.col(value) > F.lit(bounds[place])).cast("int") for place in places if place in bounds), F.lit(1))

    return sellers.select(
        "seller_id",
        "last_sale_at",
        "orders",
        "gmv",
        score("last_sale_at").alias("recency_score"),
        score("orders").alias("frequency_score"),
        score("gmv").alias("value_score"),
        F.coalesce("managed", F.lit(False)).alias("managed"),
    )


SELLER_CANCELLATION_RATE_SQL = f"""
WITH placed AS (
    SELECT DISTINCT line_id, seller_id, {month_start_of('ordered_at')} AS sale_month,
           order_status <> 'paid' OR line_status IN ('CANCELLED', 'REFUNDED', 'RETURNED') AS lost
    FROM order_lines WHERE seller_id IS NOT NULL AND order_status IN ('paid', 'cancelled', 'refunded')
)
SELECT seller_id, sale_month, CAST(count(*) AS BIGINT) AS ordered_lines,
       CAST(count(*) FILTER (lost) AS BIGINT) AS lost_lines,
       CAST(count(*) FILTER (lost) AS DOUBLE) / count(*) AS loss_rate
FROM placed GROUP BY seller_id, sale_month
"""

SELLERS_BOUGHT_TOGETHER_SQL = f"""
WITH sold AS (
    SELECT DISTINCT order_number, seller_id FROM order_lines
    WHERE {VALID_LINE} AND order_number IS NOT NULL AND seller_id IS NOT NULL
),
orders AS (SELECT seller_id, CAST(count(*) AS BIGINT) AS n FROM sold GROUP BY seller_id),
pairs AS (
    SELECT a.seller_id AS seller_a, b.seller_id AS seller_b, CAST(count(*) AS BIGINT) AS shared_orders
    FROM sold a JOIN sold b ON a.order_number = b.order_number AND a.seller_id < b.seller_id
    GROUP BY ALL
)
SELECT seller_a, seller_b, shared_orders, x.n AS orders_a, y.n AS orders_b,
       CAST(shared_orders * (SELECT count(DISTINCT order_number) FROM sold) AS DOUBLE) / (x.n * y.n) AS lift
FROM pairs JOIN orders x ON x.seller_id = seller_a JOIN orders y ON y.seller_id = seller_b
"""

SELLER_VALUE_SEGMENTS_SQL = f"""
WITH {MANAGED_SHOPS_CTE},
sellers AS (
    SELECT seller_id, max(ordered_at) AS last_sale_at, count(DISTINCT order_number) AS orders,
           coalesce(sum(CAST(gmv AS DECIMAL(18, 2))), 0) AS gmv
    FROM order_lines WHERE {VALID_LINE} AND seller_id IS NOT NULL GROUP BY seller_id
)
SELECT seller_id, last_sale_at, orders, gmv,
       1 + 5 * (rank() OVER (ORDER BY last_sale_at) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY gmv) - 1) // count(*) OVER () AS value_score,
       seller_id IN (SELECT seller_id FROM managed WHERE seller_id IS NOT NULL) AS managed
FROM sellers
"""
