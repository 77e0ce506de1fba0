"""Each query against the plain SQL that states its result, run on DuckDB."""

import datetime
import decimal
import math

import duckdb
import pytest

from vitrine.plans import (
    checks,
    commissions,
    discounts,
    follow_up,
    history,
    jobs,
    kpis,
    reconciliation,
    restatement,
    scorecard,
    sellers,
    steps,
)
from vitrine.streaming import incremental_merge, order_stream

PAIRS = {
    "shop_scorecard": scorecard.SHOP_SCORECARD_SQL,
    "scorecard_display": scorecard.SCORECARD_DISPLAY_SQL,
    "manager_portfolio": scorecard.MANAGER_PORTFOLIO_SQL,
    "multi_shop_sellers": scorecard.MULTI_SHOP_SELLERS_SQL,
    "publish_month": scorecard.PUBLISH_MONTH_SQL,
    "monthly_seller_report": scorecard.MONTHLY_SELLER_REPORT_SQL,
    "backfill_monthly_reports": scorecard.BACKFILL_MONTHLY_REPORTS_SQL,
    "write_metrics": scorecard.WRITE_METRICS_SQL,
    "export_report": scorecard.EXPORT_REPORT_SQL,
    "fresh_listing_sales": kpis.FRESH_LISTING_SALES_SQL,
    "fresh_listing_sales_strict": kpis.FRESH_LISTING_SALES_STRICT_SQL,
    "fresh_sales_by_shop": kpis.FRESH_SALES_BY_SHOP_SQL,
    "monthly_order_count": kpis.MONTHLY_ORDER_COUNT_SQL,
    "monthly_kpis": kpis.MONTHLY_KPIS_SQL,
    "publish_kpi_history": kpis.PUBLISH_KPI_HISTORY_SQL,
    "attribute_sales": kpis.ATTRIBUTE_SALES_SQL,
    "match_fresh_listings": kpis.MATCH_FRESH_LISTINGS_SQL,
    "order_size_distribution": kpis.ORDER_SIZE_DISTRIBUTION_SQL,
    "managed_shops": steps.MANAGED_SHOPS_SQL,
    "online_listings": steps.ONLINE_LISTINGS_SQL,
    "valid_order_lines": steps.VALID_ORDER_LINES_SQL,
    "typed_order_lines": steps.TYPED_ORDER_LINES_SQL,
    "first_listing_per_shop": steps.FIRST_LISTING_PER_SHOP_SQL,
    "listing_counts": steps.LISTING_COUNTS_SQL,
    "seller_gmv": steps.SELLER_GMV_SQL,
    "shop_listings": steps.SHOP_LISTINGS_SQL,
    "unmanaged_shops": steps.UNMANAGED_SHOPS_SQL,
    "repeated_key_check": steps.REPEATED_KEY_CHECK_SQL,
    "report_calendar": steps.REPORT_CALENDAR_SQL,
    "duplicate_order_lines": checks.DUPLICATE_ORDER_LINES_SQL,
    "dedupe_order_lines": checks.DEDUPE_ORDER_LINES_SQL,
    "quarantine_order_lines": checks.QUARANTINE_ORDER_LINES_SQL,
    "orphan_order_lines": checks.ORPHAN_ORDER_LINES_SQL,
    "relisted_skus": checks.RELISTED_SKUS_SQL,
    "status_value_profile": checks.STATUS_VALUE_PROFILE_SQL,
    "foreign_sku_sales": checks.FOREIGN_SKU_SALES_SQL,
    "seller_monthly_gmv": history.SELLER_MONTHLY_GMV_SQL,
    "daily_gmv": history.DAILY_GMV_SQL,
    "manager_monthly_gmv": history.MANAGER_MONTHLY_GMV_SQL,
    "top_sellers_by_gmv": history.TOP_SELLERS_BY_GMV_SQL,
    "seller_month_over_month": history.SELLER_MONTH_OVER_MONTH_SQL,
    "gmv_concentration": history.GMV_CONCENTRATION_SQL,
    "gmv_anomalies": history.GMV_ANOMALIES_SQL,
    "listing_status_mix": history.LISTING_STATUS_MIX_SQL,
    "listing_sell_through": history.LISTING_SELL_THROUGH_SQL,
    "shop_cohorts": history.SHOP_COHORTS_SQL,
    "time_to_first_sale": history.TIME_TO_FIRST_SALE_SQL,
    "late_arrivals_by_month": history.LATE_ARRIVALS_BY_MONTH_SQL,
    "restate_late_months": history.RESTATE_LATE_MONTHS_SQL,
    "heavy_hitter_sellers": history.HEAVY_HITTER_SELLERS_SQL,
    "seller_reactivation": history.SELLER_REACTIVATION_SQL,
    "kpi_sheet_rows": kpis.KPI_SHEET_ROWS_SQL,
    "stream_closed_month_order_count": order_stream.STREAM_CLOSED_MONTH_ORDER_COUNT_SQL,
    "stream_daily_gmv": order_stream.STREAM_DAILY_GMV_SQL,
    "stream_seller_month_gmv": order_stream.STREAM_SELLER_MONTH_GMV_SQL,
    "shop_discounts": discounts.SHOP_DISCOUNTS_SQL,
    "seller_cancellation_rate": sellers.SELLER_CANCELLATION_RATE_SQL,
    "sellers_bought_together": sellers.SELLERS_BOUGHT_TOGETHER_SQL,
    "seller_value_segments": sellers.SELLER_VALUE_SEGMENTS_SQL,
    "stale_listings_by_shop": follow_up.STALE_LISTINGS_BY_SHOP_SQL,
    "shop_commission_statements": commissions.SHOP_COMMISSION_STATEMENTS_SQL,
    "kpi_history_restated": restatement.KPI_HISTORY_RESTATED_SQL,
    "gmv_reconciliation": reconciliation.GMV_RECONCILIATION_SQL,
    "scorecard_month_diff": restatement.SCORECARD_MONTH_DIFF_SQL,
    "incremental_order_lines_merge": incremental_merge.INCREMENTAL_ORDER_LINES_MERGE_SQL,
}


def _norm(value):
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, decimal.Decimal):
        return float(value)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for table in ("managers", "shops", "products", "order_lines"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{sf001}/{table}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_equals_its_sql(spark, sf001, duck, name):
    got = _rows(getattr(jobs, name)(spark, sf001).collect())
    expected = _rows(duck.execute(PAIRS[name]).fetchall())
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(_same(x, y) for x, y in zip(g, e)), (g, e)
