"""Approximate monthly statistics, for when exact ones would shuffle too much.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``): each task keeps
a fixed-size register array instead of shipping every distinct value to a reducer, and
repeated rows cannot change a register. Quantiles use Spark's Greenwald-Khanna summary
(``percentile_approx``), whose rank error is 1 / ``accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.parsing import parse_amount
from vitrine.functions.periods import month_start
from vitrine.operators.filters import valid_order_lines

# Relative standard deviation of the distinct-count sketches: 0.5 %, so a 2 % bound is
# four standard deviations away.
DISTINCT_RSD = 0.005

# Rank accuracy of the quantile summaries: a rank error of at most 1 / 10,000 of the rows.
QUANTILE_ACCURACY = 10_000


def _valid_by_month(order_lines: DataFrame) -> DataFrame:
    return valid_order_lines(order_lines).withColumn("sale_month", month_start(F.col("ordered_at")))


def approx_monthly_order_count(order_lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct valid order numbers per sale month."""
    return (
        _valid_by_month(order_lines)
        .where(F.col("order_number").isNotNull())
        .groupBy("sale_month")
        .agg(F.approx_count_distinct("order_number", rsd).cast("double").alias("order_count_estimate"))
    )


def approx_distinct_skus_sold(order_lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct SKU texts sold per sale month (exact text, case and blanks count)."""
    return (
        _valid_by_month(order_lines)
        .where(F.col("sku").isNotNull())
        .groupBy("sale_month")
        .agg(F.approx_count_distinct("sku", rsd).cast("double").alias("skus_estimate"))
    )


def approx_gmv_quantiles(order_lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of valid line GMV per sale month."""
    amounts = (
        _valid_by_month(order_lines)
        .where(F.col("gmv").isNotNull())
        .select("sale_month", parse_amount(F.col("gmv")).cast("double").alias("amount"))
    )
    quantiles = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return amounts.groupBy("sale_month").agg(quantiles.alias("q")).select(
        "sale_month",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def heavy_hitter_sellers(order_lines: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Per sale month, the sellers holding at least ``threshold`` of valid line rows.

    Counting lines per (month, seller) is a partial aggregate -- each task sends one row
    per seller it saw -- so the exact shares cost no more than a sketch would, and the
    exact answer sits inside any approximate bound.
    """
    counts = (
        _valid_by_month(order_lines)
        .where(F.col("seller_id").isNotNull())
        .groupBy("sale_month", "seller_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    totals = counts.groupBy("sale_month").agg(F.sum("lines").alias("month_lines"))
    return (
        counts.join(totals, on="sale_month", how="inner")
        .withColumn("share", F.col("lines").cast("double") / F.col("month_lines").cast("double"))
        .where(F.col("share") >= threshold)
        .select("sale_month", "seller_id", "share")
    )
