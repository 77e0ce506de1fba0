"""What republishing changed: restated KPIs, and the scorecard from one month to another."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators.aggregates import month_of_index
from vitrine.operators.filters import valid_order_lines
from vitrine.plans.kpis import MONTHLY_KPIS_SQL, kpi_rows, sale_index
from vitrine.plans.scorecard import PUBLISH_MONTH_SQL
from vitrine.plans.sql_fragments import VALID_LINE, month_start_of
from vitrine.sinks.month_table import MonthTable
from vitrine.sources.tables import Marketplace

RESTATED_KPI_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("manager", T.StringType()),
        T.StructField("first_value", T.LongType()),
        T.StructField("republished_value", T.LongType()),
    ]
)

SCORECARD_MEASURES = ("listings_m", "listings_prev", "gmv_m", "gmv_2m")


def restated_kpi_table(spark: SparkSession, root: str) -> MonthTable:
    """A KPI history that keeps what was published first beside what was published last."""
    return MonthTable(spark, root, RESTATED_KPI_SCHEMA)


def publish_keeping_first(table: MonthTable, kpis: DataFrame, months: Sequence[date]) -> None:
    """Publish the KPI rows of ``months``; rows published before keep their first value."""
    keys = ["report_month", "metric", "manager"]
    before = table.read().where(F.col("report_month").isin(list(months))).select(*[F.col(k).alias(f"_{k}") for k in keys], "first_value")
    same = F.lit(True)
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col(f"_{key}"))
    rows = kpis.join(before, same, "left").select(
        *keys, F.coalesce("first_value", "value").alias("first_value"), F.col("value").alias("republished_value")
    )
    table.publish(rows, months, count_rows=False)


def months_with_sales(order_lines: DataFrame) -> list[date]:
    """First days of the months in which a valid line was ordered, in order."""
    months = valid_order_lines(order_lines).select(month_of_index(sale_index()).alias("month")).distinct()
    return sorted(row["month"] for row in months.collect())


def publish_restated_history(tables: Marketplace, managers: Sequence[str], table: MonthTable) -> None:
    """Publish every month's KPIs as they stood when the month closed, then as they stand now."""
    months = months_with_sales(tables.order_lines)
    if months:
        publish_keeping_first(table, kpi_rows(tables, months, managers, at_close=True), months)
        publish_keeping_first(table, kpi_rows(tables, months, managers), months)


def restated_kpis(table: MonthTable) -> DataFrame:
    """The table's rows, and whether any value of their month was restated."""
    rows = table.read()
    restated = rows.groupBy("report_month").agg(F.max(F.col("first_value") != F.col("republished_value")).alias("restated"))
    return rows.join(restated, "report_month").select("report_month", *RESTATED_KPI_SCHEMA.fieldNames(), "restated")


def scorecard_month_diff(table: MonthTable, before: date, after: date) -> DataFrame:
    """How each scorecard measure of a shop changed between two published months.

    A shop published in only one of them has nulls for the other month and for the changes.
    """
    published = table.read()

    def month(day: date, suffix: str) -> DataFrame:
        measures = [F.col(m).alias(f"{m}_{suffix}") for m in SCORECARD_MEASURES]
        return published.where(F.col("report_month") == F.lit(day)).select("shop_id", F.col("manager").alias(f"manager_{suffix}"), *measures)

    def compared(measure: str) -> list[F.Column]:
        old, new = F.col(f"{measure}_before"), F.col(f"{measure}_after")
        return [old, new, (new - old).cast(published.schema[measure].dataType).alias(f"{measure}_change")]

    both = month(before, "before").join(month(after, "after"), "shop_id", "full")
    manager = F.coalesce("manager_after", "manager_before").alias("manager")
    return both.select("shop_id", manager, *[column for measure in SCORECARD_MEASURES for column in compared(measure)])


# The KPIs of each month from the lines that had landed when it closed.
_CLOSED_KPIS = " UNION ALL ".join(
    f"""SELECT * FROM (WITH order_lines AS (
        SELECT * FROM main.order_lines
        WHERE epoch(synced_at) < epoch(TIMESTAMP '{(i + 1) // 12 + 2016}-{(i + 1) % 12 + 1:02d}-05')
    ) SELECT * FROM ({MONTHLY_KPIS_SQL})) WHERE report_month = DATE '{i // 12 + 2016}-{i % 12 + 1:02d}-01'"""
    for i in range(27)
)

KPI_HISTORY_RESTATED_SQL = f"""
WITH first_published AS ({_CLOSED_KPIS}),
republished AS ({MONTHLY_KPIS_SQL}),
sold AS (SELECT DISTINCT {month_start_of('ordered_at')} AS month FROM order_lines WHERE {VALID_LINE})
SELECT r.report_month, r.metric, r.manager, f.value AS first_value, r.value AS republished_value,
       bool_or(f.value <> r.value) OVER (PARTITION BY r.report_month) AS restated
FROM republished r JOIN first_published f
  ON f.report_month = r.report_month AND f.metric = r.metric AND f.manager IS NOT DISTINCT FROM r.manager
WHERE r.report_month IN (SELECT month FROM sold)
"""

SCORECARD_MONTH_DIFF_SQL = f"""
WITH card AS ({PUBLISH_MONTH_SQL}),
old AS (SELECT * FROM card WHERE report_month = DATE '2018-02-01'),
new AS (SELECT * FROM card WHERE report_month = DATE '2018-03-01')
SELECT coalesce(new.shop_id, old.shop_id) AS shop_id, coalesce(new.manager, old.manager) AS manager,
       {', '.join(f'old.{m} AS {m}_before, new.{m} AS {m}_after, new.{m} - old.{m} AS {m}_change' for m in SCORECARD_MEASURES)}
FROM old FULL JOIN new ON old.shop_id = new.shop_id
"""
