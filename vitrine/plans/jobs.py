"""Ready-to-run jobs: each takes a Spark session and the folder holding the tables.

These are the functions a scheduler calls. They use the team's standing run: the date
the current extracts were taken and the account managers whose portfolios the report
covers. Jobs that publish or keep state write under the session's shared checkpoint
folder (``spark.checkpoint.dir``) unless an output folder is given.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.periods import add_months, month_range
from vitrine.operators import sketches
from vitrine.plans import (
    checks,
    commissions,
    discounts,
    follow_up,
    history,
    kpis,
    models,
    reconciliation,
    restatement,
    scorecard,
    sellers,
    steps,
)
from vitrine.plans.params import ReportParams
from vitrine.sinks import publish
from vitrine.sources.storage import fresh_dir, path_exists
from vitrine.sources.tables import SCHEMAS, Marketplace
from vitrine.streaming import incremental_merge, order_stream

# Date the current set of extracts was taken; the run reports on the month it closes.
EXTRACT_DATE = date(2018, 4, 3)

# Account managers whose shops the monthly report covers, spelled exactly as in the lookup.
REPORT_MANAGERS = ("Inès", "Zoé", "Gaël")

STANDING_RUN = ReportParams(as_of=EXTRACT_DATE, managers=REPORT_MANAGERS)

# First and last reporting months of the history the extracts span.
HISTORY_FIRST_MONTH = date(2016, 1, 1)
HISTORY_LAST_MONTH = date(2018, 3, 1)


def _tables(spark: SparkSession, tables_dir: str) -> Marketplace:
    return Marketplace.load(spark, tables_dir)


def shop_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reporting month's scorecard, one row per managed shop."""
    return scorecard.shop_scorecard(_tables(spark, tables_dir), STANDING_RUN)


def scorecard_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scorecard as the 17 published text columns, with its published position."""
    return scorecard.scorecard_display(shop_scorecard(spark, tables_dir))


def manager_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed manager: shops, shops listing, shops selling, new listings and GMV."""
    return scorecard.manager_portfolio(shop_scorecard(spark, tables_dir), REPORT_MANAGERS)


def multi_shop_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sellers owning several managed shops, whose GMV the scorecard repeats."""
    return scorecard.multi_shop_sellers(_tables(spark, tables_dir), STANDING_RUN)


def fresh_listing_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed manager, two-month sales of products also listed in those months."""
    return kpis.fresh_listing_sales(_tables(spark, tables_dir), STANDING_RUN)


def fresh_listing_sales_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh-listing sales where a null SKU matches nothing."""
    return kpis.fresh_listing_sales(_tables(spark, tables_dir), STANDING_RUN, match_null_keys=False)


def fresh_sales_by_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh-listing sales broken down to each managed shop."""
    return kpis.fresh_sales_by_shop(_tables(spark, tables_dir), STANDING_RUN)


def monthly_order_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid orders of the reporting month across the marketplace."""
    return kpis.monthly_order_count(_tables(spark, tables_dir), STANDING_RUN)


def monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh-listing sales and order count for every reporting month of the history."""
    months = month_range(HISTORY_FIRST_MONTH, HISTORY_LAST_MONTH)
    return kpis.kpi_rows(_tables(spark, tables_dir), months, REPORT_MANAGERS)


def attribute_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-month valid lines tagged with the managed shops and managers of their seller."""
    return kpis.attribute_sales(_tables(spark, tables_dir), STANDING_RUN)


def match_fresh_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-month valid lines with the number of fresh listings carrying their SKU."""
    return kpis.match_fresh_listings(_tables(spark, tables_dir), STANDING_RUN)


def order_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month's valid orders counted by their number of valid lines."""
    return kpis.order_size_distribution(_tables(spark, tables_dir), STANDING_RUN)


def _params_for(month: date) -> ReportParams:
    return STANDING_RUN.for_month(month)


def managed_shops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shops whose account manager is on the allow-list, with the manager's name."""
    return steps.managed_shop_rows(_tables(spark, tables_dir), STANDING_RUN)


def unmanaged_shops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shops left out of the scorecard and why."""
    return steps.unmanaged_shops(_tables(spark, tables_dir), STANDING_RUN)


def online_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that went online, with creation year and month."""
    return steps.online_listing_rows(_tables(spark, tables_dir))


def valid_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines that count as sales."""
    from vitrine.operators.filters import valid_order_lines as keep_valid
    from vitrine.sources.tables import ORDER_LINE_COLUMNS

    return keep_valid(_tables(spark, tables_dir).order_lines).select(*ORDER_LINE_COLUMNS)


def typed_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines of the two months with parsed year, month and exact amount."""
    return steps.typed_order_lines(_tables(spark, tables_dir), STANDING_RUN)


def repeated_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values breaking keys expected to be unique."""
    return steps.repeated_key_check(_tables(spark, tables_dir), STANDING_RUN)


def first_listing_per_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shop's earliest online listing over all time."""
    return steps.first_listing_per_shop(_tables(spark, tables_dir))


def listing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop, online listings with a SKU created in the month and the month before."""
    return steps.listing_counts(_tables(spark, tables_dir), STANDING_RUN)


def seller_gmv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller, GMV of the month and of the two months."""
    return steps.seller_gmv(_tables(spark, tables_dir), STANDING_RUN)


def shop_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Managed shops joined to their online listings, keeping shops with none."""
    return steps.shop_listings(_tables(spark, tables_dir), STANDING_RUN)


def report_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each order date as a run date: the reporting month and its labels."""
    return steps.report_calendar(_tables(spark, tables_dir), STANDING_RUN.cutoff_day)


def duplicate_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-line ids exported more than once."""
    return checks.duplicate_order_lines(_tables(spark, tables_dir))


def dedupe_order_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the order lines without exact repeats and return the written table."""
    target = output_dir or fresh_dir(spark, "dedupe_order_lines")
    from vitrine.operators.quality import dedupe_order_lines as dedupe

    lines = _tables(spark, tables_dir).order_lines.select(*SCHEMAS["order_lines"].fieldNames())
    dedupe(lines).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def quarantine_order_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split order lines into a clean table and a quarantine table (the partitions
    ``outcome=clean`` and ``outcome=quarantine``); return the quarantine.

    Each is written in a pass of its own: one write of both would sort the rows by outcome.
    """
    target = output_dir or fresh_dir(spark, "quarantine_order_lines")
    if path_exists(spark, target):
        raise FileExistsError(target)
    split = checks.split_order_lines(_tables(spark, tables_dir).order_lines)
    clean = F.col("reason").isNull()
    for outcome, rows in (("clean", split.where(clean)), ("quarantine", split.where(~clean))):
        rows.write.mode("errorifexists").parquet(f"{target}/outcome={outcome}")
    return checks.quarantined(spark.read.parquet(f"{target}/outcome=quarantine"))


def orphan_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose SKU or seller is unknown."""
    return checks.orphan_order_lines(_tables(spark, tables_dir))


def relisted_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs carried by more than one listing."""
    return checks.relisted_skus(_tables(spark, tables_dir))


def status_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored status spellings and whether the exact filters keep them."""
    return checks.status_value_profile(_tables(spark, tables_dir))


def foreign_sku_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines whose SKU is listed only by other sellers' shops."""
    return checks.foreign_sku_sales(_tables(spark, tables_dir))


def seller_monthly_gmv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GMV, lines and orders per seller and month over the history."""
    return history.seller_monthly_gmv(_tables(spark, tables_dir))


def daily_gmv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marketplace-wide daily valid lines, orders and GMV."""
    return history.daily_gmv(_tables(spark, tables_dir))


def manager_monthly_gmv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly GMV credited to each listed manager."""
    return history.manager_monthly_gmv(_tables(spark, tables_dir), STANDING_RUN)


def top_sellers_by_gmv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-GMV sellers of every month, ties kept."""
    return history.top_sellers_by_gmv(_tables(spark, tables_dir))


def seller_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller, GMV of the month against the month before."""
    return history.seller_month_over_month(_tables(spark, tables_dir), STANDING_RUN)


def gmv_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, how concentrated GMV is among sellers."""
    return history.gmv_concentration(_tables(spark, tables_dir))


def gmv_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller-months whose GMV jumps above three times the trailing mean."""
    return history.gmv_anomalies(_tables(spark, tables_dir))


def listing_status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings created per month and stored status."""
    return history.listing_status_mix(_tables(spark, tables_dir))


def listing_sell_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creation month, the share of new online listings sold within sixty days."""
    return history.listing_sell_through(_tables(spark, tables_dir))


def shop_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shops by first-listing month and how many list again in each later month."""
    return history.shop_cohorts(_tables(spark, tables_dir), STANDING_RUN.month)


def time_to_first_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop, days from its first online listing to its first sale of its own SKUs."""
    return history.time_to_first_sale(_tables(spark, tables_dir))


def late_arrivals_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale month, lines and valid GMV that landed after the report closed."""
    return history.late_arrivals_by_month(_tables(spark, tables_dir))


def restate_late_months(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Find months whose published order count changed after closing, and republish the
    KPI history of every restated month."""
    tables = _tables(spark, tables_dir)
    restatements = history.restated_months(tables)
    restated = [r["sale_month"] for r in restatements.where("restated").select("sale_month").collect()]
    if restated:
        table = publish.kpi_history_table(spark, output_dir or fresh_dir(spark, "kpi_history"))
        publish.publish_kpis(tables, restated, REPORT_MANAGERS, table)
    return restatements


def linked_shop_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of shops sharing an owner or a listing creator."""
    return history.linked_shop_groups(_tables(spark, tables_dir))


def approx_monthly_order_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct valid orders per month."""
    return sketches.approx_monthly_order_count(_tables(spark, tables_dir).order_lines)


def approx_distinct_skus_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct SKUs sold per month."""
    return sketches.approx_distinct_skus_sold(_tables(spark, tables_dir).order_lines)


def approx_gmv_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line GMV per month."""
    return sketches.approx_gmv_quantiles(_tables(spark, tables_dir).order_lines)


def heavy_hitter_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, sellers holding at least five percent of valid lines."""
    return sketches.heavy_hitter_sellers(_tables(spark, tables_dir).order_lines)


def publish_month(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the scorecard of the month before the reporting month, then of the
    reporting month twice, and return the scorecard table read back."""
    tables = _tables(spark, tables_dir)
    table = publish.scorecard_table(spark, output_dir or fresh_dir(spark, "scorecard"))
    for params in (_params_for(STANDING_RUN.previous), STANDING_RUN, STANDING_RUN):
        publish.publish_scorecards(tables, [params.month], params.managers, table)
    return table.read()


def publish_kpi_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the KPIs of the reporting month and the two before it in order, then of
    the reporting month again, and return the KPI history read back."""
    tables = _tables(spark, tables_dir)
    table = publish.kpi_history_table(spark, output_dir or fresh_dir(spark, "kpi_history"))
    month = STANDING_RUN.month
    for m in (add_months(month, -2), add_months(month, -1), month, month):
        publish.publish_kpis(tables, [m], REPORT_MANAGERS, table)
    return table.read()


def export_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the month's display as one ``;``-separated file and return it parsed back."""
    folder = output_dir or fresh_dir(spark, "export")
    path = publish.export_display(scorecard_display(spark, tables_dir), folder)
    return publish.read_export(spark, path)


def write_metrics(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the month's scorecard and report the rows and cells written."""
    tables = _tables(spark, tables_dir)
    table = publish.scorecard_table(spark, output_dir or fresh_dir(spark, "scorecard"))
    staged = publish.publish_scorecards(tables, [STANDING_RUN.month], REPORT_MANAGERS, table)
    return publish.write_metrics(STANDING_RUN.month, staged)


def backfill_monthly_reports(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the scorecard of every reporting month of the history after the first,
    resumably, and return the published table."""
    tables = _tables(spark, tables_dir)
    table = publish.scorecard_table(spark, output_dir or fresh_dir(spark, "scorecard_backfill"))
    months = month_range(add_months(HISTORY_FIRST_MONTH, 1), HISTORY_LAST_MONTH)
    publish.backfill_scorecards(tables, months, REPORT_MANAGERS, table)
    return table.read()


def monthly_seller_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The monthly run: publish scorecard, display export and KPIs; return the scorecard."""
    tables = _tables(spark, tables_dir)
    return publish.monthly_report(tables, STANDING_RUN, output_dir or fresh_dir(spark, "monthly_report"))


def _order_lines_source(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/order_lines.parquet"


def stream_closed_month_order_count(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream the order lines and keep each month's distinct valid orders counted up to
    the month's close; return the result table once the available lines are processed."""
    root = output_dir or fresh_dir(spark, "stream_closed_month_order_count")
    started = order_stream.run_closed_month_order_counts(spark, _order_lines_source(tables_dir), root)
    return order_stream.run_to_end(started)


def stream_daily_gmv(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream the order lines and keep daily valid lines and GMV, three days' grace."""
    root = output_dir or fresh_dir(spark, "stream_daily_gmv")
    started = order_stream.run_daily_valid_gmv(spark, _order_lines_source(tables_dir), root)
    return order_stream.run_to_end(started)


def stream_seller_month_gmv(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream the order lines and keep the seller-by-month GMV table, each line once."""
    root = output_dir or fresh_dir(spark, "stream_seller_month_gmv")
    started = order_stream.run_seller_month_gmv(spark, _order_lines_source(tables_dir), root)
    return order_stream.run_to_end(started)


def incremental_order_lines_merge(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge landing days of order lines into the current order-lines table, in order,
    resumably; return the merged table."""
    root = output_dir or fresh_dir(spark, "order_lines_current")
    incremental_merge.merge_landing_days(spark, _tables(spark, tables_dir).order_lines, root)
    return incremental_merge.current_table(spark, root)


def shop_dormancy_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per managed shop, the risk of listing nothing in the reporting month, learned
    from history up to the month before."""
    return models.shop_dormancy_scores(_tables(spark, tables_dir), REPORT_MANAGERS, STANDING_RUN.previous)


def next_month_gmv_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller, the GMV forecast for the month after the reporting month."""
    return models.seller_gmv_forecast(_tables(spark, tables_dir), STANDING_RUN.month)


def listing_sale_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent online listings scored by their chance of selling within sixty days."""
    return models.listing_sale_scores(_tables(spark, tables_dir), EXTRACT_DATE)


def seller_reactivation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sellers selling again after three or more months without valid sales."""
    return history.seller_reactivation(_tables(spark, tables_dir))


def kpi_sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI history as one row per month with a column per listed manager."""
    months = month_range(HISTORY_FIRST_MONTH, HISTORY_LAST_MONTH)
    return kpis.kpi_sheet_rows(_tables(spark, tables_dir), months, REPORT_MANAGERS)


def seller_cancellation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each seller's ordered lines that were cancelled, refunded or returned, by month."""
    return sellers.seller_cancellation_rate(_tables(spark, tables_dir))


def sellers_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of sellers that meet in the same orders, for joint promotions and grouped delivery."""
    return sellers.sellers_bought_together(_tables(spark, tables_dir))


def seller_value_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every seller scored by how recently, how often and how much it sells."""
    return sellers.seller_value_segments(_tables(spark, tables_dir), REPORT_MANAGERS)


def stale_listings_by_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per managed shop, listings on sale for over sixty days without a sale."""
    return follow_up.stale_listings_by_shop(_tables(spark, tables_dir), STANDING_RUN)


def shop_commission_statements(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the commission statements of every month and return them."""
    table = commissions.statement_table(spark, output_dir or fresh_dir(spark, "commission_statements"))
    commissions.publish_statements(_tables(spark, tables_dir), table)
    return table.read().withColumnRenamed("report_month", "sale_month")


def shop_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop, how often and how far its products sell below their asking price."""
    return discounts.shop_discounts(_tables(spark, tables_dir))


def gmv_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line of the reporting month by what the scorecard makes of it."""
    return reconciliation.gmv_reconciliation(_tables(spark, tables_dir), STANDING_RUN)


def kpi_history_restated(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the KPI history as of each month's close, republish it from all lines, and
    return first and republished values side by side."""
    table = restatement.restated_kpi_table(spark, output_dir or fresh_dir(spark, "kpi_history_restated"))
    restatement.publish_restated_history(_tables(spark, tables_dir), REPORT_MANAGERS, table)
    return restatement.restated_kpis(table)


def scorecard_month_diff(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the scorecards of the reporting month and the one before, and compare them."""
    tables = _tables(spark, tables_dir)
    table = publish.scorecard_table(spark, output_dir or fresh_dir(spark, "scorecard"))
    months = [STANDING_RUN.previous, STANDING_RUN.month]
    publish.publish_scorecards(tables, months, REPORT_MANAGERS, table)
    return restatement.scorecard_month_diff(table, *months)
