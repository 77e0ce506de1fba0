"""Laws the queries keep on the small tables with nulls, repeated rows and repeated keys."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from vitrine.plans import jobs
from vitrine.sources.tables import read_table


def test_valid_filter_is_idempotent(spark, odd):
    from vitrine.operators.filters import valid_order_lines

    once = valid_order_lines(read_table(spark, odd, "order_lines"))
    assert once.exceptAll(valid_order_lines(once)).count() == 0


def test_managed_and_unmanaged_shops_cover_all_shops(spark, odd):
    managed = jobs.managed_shops(spark, odd).select("shop_id").distinct()
    unmanaged = jobs.unmanaged_shops(spark, odd).select("shop_id")
    shops = read_table(spark, odd, "shops").select("shop_id")
    assert managed.unionByName(unmanaged).distinct().count() == shops.count()
    assert managed.join(unmanaged, "shop_id").count() == 0


def test_strict_fresh_sales_never_exceed_loose(spark, odd):
    loose = {r["manager"]: r["fresh_sales"] for r in jobs.fresh_listing_sales(spark, odd).collect()}
    strict = {r["manager"]: r["fresh_sales"] for r in jobs.fresh_listing_sales_strict(spark, odd).collect()}
    assert set(loose) == set(strict) == set(jobs.REPORT_MANAGERS)
    assert all(strict[m] <= loose[m] for m in loose)


def test_order_sizes_sum_to_order_count(spark, odd):
    sizes = jobs.order_size_distribution(spark, odd).agg(F.sum("orders")).first()[0] or 0
    assert sizes == jobs.monthly_order_count(spark, odd).first()["order_count"]


def test_dedupe_is_idempotent_and_keeps_every_row(spark, odd, scratch):
    lines = read_table(spark, odd, "order_lines")
    deduped = jobs.dedupe_order_lines(spark, odd, output_dir=f"{scratch}/d")
    assert deduped.count() == deduped.distinct().count() == lines.select("line_id").distinct().count()
    assert lines.distinct().exceptAll(deduped).count() == 0
    assert deduped.distinct().exceptAll(deduped).count() == 0


def test_quarantine_splits_every_row_once(spark, odd, scratch):
    from vitrine.plans import checks

    split = checks.split_order_lines(read_table(spark, odd, "order_lines"))
    assert split.count() == read_table(spark, odd, "order_lines").count()
    quarantined = jobs.quarantine_order_lines(spark, odd, output_dir=f"{scratch}/q")
    assert quarantined.count() == split.where(F.col("reason").isNotNull()).count()
    assert set(r[0] for r in quarantined.select("reason").distinct().collect()) <= {"bad_ordered_at", "bad_gmv"}


def test_shop_listings_keep_every_managed_shop(spark, odd):
    listed = jobs.shop_listings(spark, odd).select("shop_id").distinct().count()
    assert listed == jobs.managed_shops(spark, odd).select("shop_id").distinct().count()


def test_attribution_keeps_every_line(spark, odd):
    attributed = jobs.attribute_sales(spark, odd).count()
    assert attributed >= jobs.typed_order_lines(spark, odd).count()


def test_monthly_report_refuses_repeated_managed_shops(spark, odd, scratch):
    repeats = jobs.repeated_key_check(spark, odd).where("key_name = 'managed_shop_id'").count()
    if repeats == 0:
        pytest.skip("no repeated managed shop in these tables")
    with pytest.raises((PySparkException, Py4JJavaError)):
        jobs.monthly_seller_report(spark, odd, output_dir=f"{scratch}/m")


def test_approximate_counts_stay_within_two_percent(spark, odd):
    from vitrine.operators.filters import valid_order_lines
    from vitrine.functions.periods import month_start

    lines = valid_order_lines(read_table(spark, odd, "order_lines")).withColumn(
        "sale_month", month_start(F.col("ordered_at"))
    )
    exact = {r[0]: r[1] for r in lines.groupBy("sale_month").agg(F.count_distinct("order_number")).collect()}
    estimate = {r[0]: r[1] for r in jobs.approx_monthly_order_count(spark, odd).collect()}
    assert set(estimate) == {m for m, n in exact.items() if n > 0}
    assert all(abs(estimate[m] - exact[m]) <= 0.02 * exact[m] for m in estimate)


def test_quantiles_respect_the_rank_bound(spark, sf0001):
    from vitrine.operators.filters import valid_order_lines
    from vitrine.functions.periods import month_start

    lines = valid_order_lines(read_table(spark, sf0001, "order_lines")).where("gmv is not null")
    values = {}
    for r in lines.select(month_start(F.col("ordered_at")).alias("m"), F.col("gmv").cast("double")).collect():
        values.setdefault(r[0], []).append(r[1])
    for row in jobs.approx_gmv_quantiles(spark, sf0001).collect():
        month = values[row["sale_month"]]
        n = len(month)
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            assert sum(x <= v for x in month) >= (q - 0.01) * n
            assert sum(x >= v for x in month) >= (1 - q - 0.01) * n


def test_report_plans_stay_in_the_jvm(spark, sf001):
    for job in (jobs.shop_scorecard, jobs.fresh_listing_sales, jobs.monthly_kpis, jobs.listing_sell_through):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_models_run_on_odd_tables(spark, odd):
    managed = jobs.managed_shops(spark, odd).select("shop_id").distinct().count()
    assert jobs.shop_dormancy_model(spark, odd).count() == managed
    assert jobs.next_month_gmv_forecast(spark, odd).where("gmv_forecast < 0").count() == 0
    assert jobs.listing_sale_propensity(spark, odd).where("score < 0 or score > 1").count() == 0


def test_approximate_sku_counts_stay_within_two_percent(spark, sf001):
    from vitrine.functions.periods import month_start
    from vitrine.operators.filters import valid_order_lines

    lines = valid_order_lines(read_table(spark, sf001, "order_lines")).where("sku is not null")
    by_month = lines.groupBy(month_start(F.col("ordered_at")).alias("m")).agg(F.count_distinct("sku"))
    exact = {r[0]: r[1] for r in by_month.collect()}
    estimate = {r[0]: r[1] for r in jobs.approx_distinct_skus_sold(spark, sf001).collect()}
    assert set(estimate) == set(exact)
    assert all(abs(estimate[m] - exact[m]) <= 0.02 * exact[m] for m in exact)
