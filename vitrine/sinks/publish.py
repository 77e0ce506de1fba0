"""Publishing the monthly report: scorecard table, display export and KPI history.

Outputs are keyed by reporting month. Publishing a month replaces that month and
leaves the others as they are, so reruns and backfills are idempotent; see
:mod:`vitrine.sinks.month_table` for how a month is swapped without rewriting files.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.plans import kpis, scorecard
from vitrine.plans.params import ReportParams
from vitrine.sinks.month_table import MonthTable, Staged
from vitrine.sources.landing import SNAPSHOT_EXTRACTS, Extract, land_extract_snapshot, load_snapshot
from vitrine.sources.schema_check import require_columns
from vitrine.sources.snapshot_check import require_sound_snapshot
from vitrine.sources.storage import list_dir_names
from vitrine.sources.tables import SHOP_COLUMNS, Marketplace

SCORECARD_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in (*SHOP_COLUMNS, "manager", "first_listed_at")]
    + [
        T.StructField("first_month", T.IntegerType()),
        T.StructField("first_year", T.IntegerType()),
        T.StructField("listings_m", T.LongType()),
        T.StructField("listings_prev", T.LongType()),
        T.StructField("gmv_m", T.DecimalType(28, 2)),
        T.StructField("gmv_2m", T.DecimalType(28, 2)),
    ]
)

KPI_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("manager", T.StringType()),
        T.StructField("value", T.LongType()),
    ]
)

WRITE_METRICS_SCHEMA = T.StructType(
    [T.StructField("rows_written", T.LongType()), T.StructField("cells_written", T.LongType())]
)

# Number of spreadsheet cells a published scorecard row fills.
DISPLAY_CELLS_PER_ROW = len(scorecard.DISPLAY_COLUMNS)

# Field separator of the spreadsheet export.
EXPORT_SEPARATOR = ";"


def scorecard_table(spark: SparkSession, root: str) -> MonthTable:
    """The month-partitioned scorecard table at ``root``."""
    return MonthTable(spark, root, SCORECARD_SCHEMA)


def kpi_history_table(spark: SparkSession, root: str) -> MonthTable:
    """The long KPI history table at ``root``: (report_month, metric, manager, value)."""
    return MonthTable(spark, root, KPI_SCHEMA)


def publish_scorecards(
    tables: Marketplace, months: Sequence[date], managers: Sequence[str], table: MonthTable
) -> Staged:
    """Compute and publish the scorecard of every month in ``months`` in one pass."""
    return table.publish(scorecard.shop_scorecards(tables, months, managers), months)


def publish_kpis(tables: Marketplace, months: Sequence[date], managers: Sequence[str], table: MonthTable) -> Staged:
    """Add or replace the KPI rows of ``months`` in the KPI history."""
    return table.publish(kpis.kpi_rows(tables, months, managers), months)


def write_metrics_table(spark: SparkSession, root: str) -> MonthTable:
    """The table of rows and cells each monthly publish wrote."""
    return MonthTable(spark, root, WRITE_METRICS_SCHEMA)


def write_metrics(month: date, staged: Staged) -> DataFrame:
    """Rows and spreadsheet cells written by a one-month scorecard publish."""
    spark = SparkSession.active()
    schema = "report_month date, rows_written bigint, cells_written bigint"
    return spark.createDataFrame([(month, staged.rows, staged.rows * DISPLAY_CELLS_PER_ROW)], schema)


def export_display(display: DataFrame, folder: str) -> str:
    """Write the display rows as one headed, ``;``-separated UTF-8 file in position order.

    Fields holding the separator, a quote or a line break are quoted, with inner quotes
    doubled; no blank is trimmed. Returns the path of the file written under ``folder``.
    The file is the spreadsheet's single upload, so one task gathers, sorts and writes its
    rows.
    """
    ordered = display.repartition(1).sortWithinPartitions("position").drop("position")
    (
        ordered.write.mode("errorifexists")
        .option("header", True)
        .option("sep", EXPORT_SEPARATOR)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )
    parts = [n for n in list_dir_names(display.sparkSession, folder) if n.startswith("part-") and n.endswith(".csv")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one export file in {folder}, found {len(parts)}")
    return f"{folder.rstrip('/')}/{parts[0]}"


def current_export(spark: SparkSession, output_root: str, month: date) -> str | None:
    """The display export of the month's committed scorecard run, or None before the first.

    Exports of earlier runs, and of runs that failed before their commit, stay beside it.
    """
    run = scorecard_table(spark, f"{output_root}/scorecard").committed_months().get(month)
    folder = f"{output_root}/export/report_month={month.isoformat()}/run={run}"
    names = [n for n in list_dir_names(spark, folder) if n.startswith("part-") and n.endswith(".csv")]
    return f"{folder}/{names[0]}" if run and names else None


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Parse an export file back: every field as text, empty fields as '', and the line
    order (1-based, header excluded) as ``position``."""
    frame = (
        spark.read.option("header", True)
        .option("sep", EXPORT_SEPARATOR)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .schema(T.StructType([T.StructField(c, T.StringType()) for c in scorecard.DISPLAY_COLUMNS]))
        .csv(path)
    )
    # A multi-line CSV file is read by a single task in file order, so the generated ids
    # are consecutive from 0 and give the line order.
    return frame.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("position"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in scorecard.DISPLAY_COLUMNS],
    )


def backfill_scorecards(
    tables: Marketplace,
    months: Sequence[date],
    managers: Sequence[str],
    table: MonthTable,
    months_per_step: int = 6,
) -> list[Staged]:
    """Publish every month in ``months`` that is not published yet, a few months per step.

    Each step computes its months in one pass and commits them together, so a restart
    after a stop resumes with the first month not committed; months already committed
    are not redone, and months outside ``months`` are never touched.
    """
    done = set(table.committed_months())
    pending = [m for m in sorted(set(months)) if m not in done]
    steps = []
    for start in range(0, len(pending), months_per_step):
        chunk = pending[start : start + months_per_step]
        steps.append(publish_scorecards(tables, chunk, managers, table))
    return steps


def monthly_report(tables: Marketplace, params: ReportParams, output_root: str) -> DataFrame:
    """The monthly run: scorecard table, display export, KPI history and write metrics
    (rows and cells written) for month M.

    All outputs are written first and committed only when every write succeeded, so a
    missing column, a repeated managed shop or an unparseable summed amount stops the run
    before anything becomes visible. Returns the published scorecard rows of the month.
    """
    spark = tables.shops.sparkSession
    month = params.month
    card_table = scorecard_table(spark, f"{output_root}/scorecard")
    kpi_table = kpi_history_table(spark, f"{output_root}/kpi_history")
    metrics_table = write_metrics_table(spark, f"{output_root}/write_metrics")

    require_columns(tables)
    card = scorecard.shop_scorecards(tables, [month], params.managers)
    staged_card = card_table.stage(card, [month])
    # The display is rendered from the staged rows, not recomputed from the extracts;
    # its folder is named after the scorecard run, so the month's current export is the
    # one of the committed scorecard run.
    staged_rows = (
        spark.read.parquet(f"{card_table.root}/data/run={staged_card.run}").drop("report_month")
        if staged_card.rows
        else card.drop("report_month").limit(0)
    )
    export_folder = f"{output_root}/export/report_month={month.isoformat()}/run={staged_card.run}"
    export_display(scorecard.scorecard_display(staged_rows), export_folder)
    staged_kpis = kpi_table.stage(kpis.kpi_rows(tables, [month], params.managers), [month])
    staged_metrics = metrics_table.stage(write_metrics(month, staged_card), [month], count_rows=False)

    card_table.commit(staged_card)
    kpi_table.commit(staged_kpis)
    metrics_table.commit(staged_metrics)
    return card_table.read().where(F.col("report_month") == F.lit(month))


def monthly_report_from_extracts(
    spark: SparkSession,
    source_dir: str,
    snapshot_root: str,
    output_root: str,
    params: ReportParams,
    extracts: Sequence[Extract] = SNAPSHOT_EXTRACTS,
    earlier: date | None = None,
) -> DataFrame:
    """The monthly run from raw CSV extracts: land them under the run date, load that
    snapshot and publish the month's report from it.

    A missing extract or required header stops the run before anything is published.
    So does, when ``earlier`` names the snapshot to compare with, an extract that has shrunk or
    was not exported anew. Repeating the run lands and publishes the same rows again in place of the earlier ones.
    """
    land_extract_snapshot(spark, source_dir, snapshot_root, params.as_of, extracts)
    tables = load_snapshot(spark, snapshot_root, params.as_of)
    if earlier:
        require_sound_snapshot(tables, load_snapshot(spark, snapshot_root, earlier))
    return monthly_report(tables, params, output_root)
