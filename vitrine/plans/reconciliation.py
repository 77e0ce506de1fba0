"""Accounts for every order line of a month: what the scorecard credits and why the rest is left out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.parsing import parse_amount
from vitrine.functions.periods import text_month, text_year
from vitrine.operators.aggregates import AMOUNT_SUM_TYPE, month_index, month_index_of
from vitrine.operators.filters import PAID_ORDER_STATUS, is_valid_line, managed_shops, prune_order_months
from vitrine.operators.joins import left_join_skipping_null_keys
from vitrine.plans.params import ReportParams
from vitrine.plans.sql_fragments import M_INDEX, MANAGED_SHOPS_CTE, VALID_LINE, amount_of, month_index_of as month_index_sql
from vitrine.sources.tables import Marketplace

# What can become of an order line, in the order in which the reasons are tried.
OUTCOMES = ("not_paid", "dropped_line", "no_seller", "no_shop", "unmanaged", "credited")


def gmv_reconciliation(tables: Marketplace, params: ReportParams) -> DataFrame:
    """Lines, GMV and GMV credited on the scorecard for each outcome, zeros included.

    Every line of the month, repeats included, has exactly one outcome. ``gmv`` is null for
    lines that are no sales, whose amounts need not be numbers. The scorecard credits a line
    to every managed shop of its seller, so ``scorecard_gmv`` can exceed ``gmv``.
    """
    sold = month_index(text_year(F.col("ordered_at")), text_month(F.col("ordered_at")))
    paid = F.col("order_status").eqNullSafe(PAID_ORDER_STATUS)
    kept = F.coalesce(is_valid_line(), F.lit(False))
    status = F.when(~paid, "not_paid").when(~kept, "dropped_line").when(F.col("seller_id").isNull(), "no_seller")
    lines = prune_order_months(tables.order_lines, [params.month]).where(sold == month_index_of(params.month))
    # Sums per seller come first, so that shops are joined to few rows.
    per_seller = (
        lines.select(
            F.when(kept, F.col("seller_id")).alias("seller_id"),
            status.alias("outcome"),
            F.when(kept, parse_amount(F.col("gmv"))).alias("amount"),
        )
        .groupBy("seller_id", "outcome")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("gmv"))
    )
    managed = managed_shops(tables.shops, tables.managers, params.managers).select("seller_id", F.lit(1).alias("managed"))
    owned = tables.shops.select("seller_id", F.lit(0).alias("managed"))
    sellers = owned.unionByName(managed).where(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(F.sum("managed").alias("shops"))
    found = left_join_skipping_null_keys(per_seller, sellers, "seller_id")
    outcome = F.coalesce("outcome", F.when(F.col("shops").isNull(), "no_shop").when(F.col("shops") == 0, "unmanaged").otherwise("credited"))
    credited = F.when(outcome == "credited", F.col("gmv") * F.col("shops"))
    totals = found.groupBy(outcome.alias("outcome")).agg(F.sum("lines").alias("lines"), F.sum("gmv").alias("gmv"), F.sum(credited).alias("scorecard_gmv"))
    every = tables.order_lines.sparkSession.createDataFrame([(name,) for name in OUTCOMES], "outcome string")
    is_sale = ~F.col("outcome").isin("not_paid", "dropped_line")
    return every.join(totals, "outcome", "left").select(
        "outcome",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.when(is_sale, F.coalesce("gmv", F.lit(0))).cast(AMOUNT_SUM_TYPE).alias("gmv"),
        F.coalesce("scorecard_gmv", F.lit(0)).cast("decimal(38,2)").alias("scorecard_gmv"),
    )


GMV_RECONCILIATION_SQL = f"""
WITH {MANAGED_SHOPS_CTE},
lines AS (
    SELECT CASE WHEN order_status IS DISTINCT FROM 'paid' THEN 'not_paid'
                WHEN NOT coalesce({VALID_LINE}, false) THEN 'dropped_line'
                WHEN seller_id IS NULL THEN 'no_seller'
                WHEN seller_id NOT IN (SELECT seller_id FROM shops WHERE seller_id IS NOT NULL) THEN 'no_shop'
                WHEN seller_id NOT IN (SELECT seller_id FROM managed WHERE seller_id IS NOT NULL) THEN 'unmanaged'
                ELSE 'credited' END AS outcome,
           CASE WHEN {VALID_LINE} THEN {amount_of('gmv')} END AS amount,
           (SELECT count(*) FROM managed m WHERE m.seller_id = o.seller_id) AS shops
    FROM order_lines o WHERE {month_index_sql('ordered_at')} = {M_INDEX}
),
names(outcome) AS (VALUES {', '.join(f"('{name}')" for name in OUTCOMES)})
SELECT n.outcome, count(l.outcome) AS lines,
       CASE WHEN n.outcome NOT IN ('not_paid', 'dropped_line')
            THEN CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) END AS gmv,
       CAST(coalesce(sum(amount * shops) FILTER (WHERE n.outcome = 'credited'), 0) AS DECIMAL(38,2)) AS scorecard_gmv
FROM names n LEFT JOIN lines l ON l.outcome = n.outcome GROUP BY n.outcome
"""
