"""Order lines stored by order month give the same reports, reading fewer files."""

import os

import pytest

from vitrine.plans import jobs
from vitrine.sources.landing import land_order_lines_by_month
from vitrine.sources.tables import read_table

MONTH_SCOPED = (
    "shop_scorecard",
    "seller_gmv",
    "typed_order_lines",
    "fresh_listing_sales",
    "monthly_order_count",
    "attribute_sales",
    "match_fresh_listings",
    "order_size_distribution",
    "seller_month_over_month",
    "multi_shop_sellers",
    "monthly_kpis",
    "valid_order_lines",
)


@pytest.fixture(scope="module")
def by_month(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("by_month"))
    for name in ("managers", "shops", "products"):
        read_table(spark, sf001, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    land_order_lines_by_month(read_table(spark, sf001, "order_lines"), os.path.join(folder, "order_lines.parquet"))
    return folder


@pytest.mark.parametrize("name", MONTH_SCOPED)
def test_same_rows_as_the_plain_layout(spark, sf001, by_month, name):
    job = getattr(jobs, name)
    assert sorted(job(spark, by_month).collect()) == sorted(job(spark, sf001).collect())


def test_month_reports_read_only_their_months(spark, by_month):
    frame = jobs.shop_scorecard(spark, by_month)
    explain = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString
    plan = explain(frame._jdf.queryExecution(), "formatted")
    filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    assert filters and "order_month" in filters[0] and "2018-03-01" in filters[0] and "2018-02-01" in filters[0]
    months = {
        r[0] for r in read_table(spark, by_month, "order_lines").select("order_month").distinct().collect()
    }
    assert len(months) > 3
