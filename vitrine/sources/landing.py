"""Landing a snapshot of raw extracts as Parquet, and loading the report's tables from it.

The upstream database dumps its collections as CSV files. A snapshot lands a listed set
of them under one snapshot date, each as a Parquet table of text columns, and reports
each extract's status: landed with its record count, or missing. A missing file does
not stop the others; any other read error fails the job.

Each landing writes a folder of its own, and a marker that is written last makes it the
date's snapshot. Landing a date again therefore replaces the snapshot as a whole: readers
see the old extracts or the new ones, and a landing that stopped half-way is never seen.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.periods import month_or_undated
from vitrine.operators.columns import rename_columns, select_columns
from vitrine.sources.csv_extracts import LATIN1, SOURCE_HEADERS, MissingColumnsError, read_csv_text
from vitrine.sources.storage import append_marker, path_exists, read_markers
from vitrine.sources.tables import ORDER_MONTH_COLUMN, Marketplace


@dataclass(frozen=True)
class Extract:
    """One file of a snapshot: its stem and its text encoding."""

    name: str
    encoding: str = "UTF-8"


class MissingExtractError(FileNotFoundError):
    """A snapshot lacks an extract that the reports require."""


# The extracts of a full snapshot; the account-manager lookup is hand-kept in Latin-1.
SNAPSHOT_EXTRACTS = (
    Extract("managers", LATIN1),
    Extract("shops"),
    Extract("products"),
    Extract("order_lines"),
    Extract("quotations"),
)


def _snapshot_path(snapshot_root: str, snapshot_date: date) -> str:
    return f"{snapshot_root.rstrip('/')}/snapshot_date={snapshot_date.isoformat()}"


def land_extract_snapshot(
    spark: SparkSession,
    source_dir: str,
    snapshot_root: str,
    snapshot_date: date,
    extracts: Sequence[Extract] = SNAPSHOT_EXTRACTS,
) -> DataFrame:
    """Land ``<source_dir>/<name>.csv`` for each extract; return (extract, status, rows).

    An earlier landing of the date is replaced once all extracts are written. Each file is
    parsed once; records are counted from the landed Parquet footers, and a quoted line
    break does not start a record.
    """
    folder = _snapshot_path(snapshot_root, snapshot_date)
    landing = f"landing={uuid.uuid4().hex[:12]}"
    rows: dict[str, int | None] = {}
    for extract in extracts:
        source = f"{source_dir.rstrip('/')}/{extract.name}.csv"
        if not path_exists(spark, source):
            rows[extract.name] = None
            continue
        target = f"{folder}/{landing}/extract={extract.name}"
        read_csv_text(spark, source, extract.encoding).write.mode("errorifexists").parquet(target)
        rows[extract.name] = spark.read.parquet(target).count()
    append_marker(spark, f"{folder}/_landings", json.dumps({"landing": landing, "rows": rows}))
    results = [(name, "missing" if count is None else "landed", count) for name, count in rows.items()]
    return spark.createDataFrame(results, "extract string, status string, rows bigint")


def read_landed(spark: SparkSession, snapshot_root: str, snapshot_date: date, name: str) -> DataFrame:
    """An extract of the date's current snapshot, every column as text.

    Raises :class:`MissingExtractError` when the date has no snapshot or its snapshot was
    landed without this extract.
    """
    folder = _snapshot_path(snapshot_root, snapshot_date)
    landings = read_markers(spark, f"{folder}/_landings")
    current = json.loads(landings[-1]) if landings else {"rows": {}}
    if current["rows"].get(name) is None:
        raise MissingExtractError(f"{folder}: no landed extract {name}")
    return spark.read.parquet(f"{folder}/{current['landing']}/extract={name}")


def load_snapshot(
    spark: SparkSession,
    snapshot_root: str,
    snapshot_date: date,
    headers: Mapping[str, Mapping[str, str]] = SOURCE_HEADERS,
) -> Marketplace:
    """The report's tables from a landed snapshot, under their canonical column names.

    ``headers`` maps each extract's source headers to canonical names. A missing extract or
    header raises before any row is read. Raw order lines carry no line id or landing time.
    """
    tables, missing = {}, []
    for name, columns in headers.items():
        landed = read_landed(spark, snapshot_root, snapshot_date, name)
        absent = [header for header in columns if header not in landed.columns]
        missing += [(name, header) for header in absent]
        if not absent:
            tables[name] = rename_columns(select_columns(landed, columns), columns)
    if missing:
        raise MissingColumnsError(f"required columns missing: {missing}")
    return Marketplace(**tables)


def land_order_lines_by_month(order_lines: DataFrame, target: str) -> None:
    """Store order lines partitioned by the month their order date names.

    Monthly reports then read only the partitions of the months they cover instead of
    the whole history. Rows whose date text names no month go to a partition of their
    own, which month-scoped reports still read, so a malformed row among the lines they
    sum still stops them. Each task sorts its rows by month before writing, so it keeps
    one file open at a time.
    """
    month = month_or_undated(F.col("ordered_at")).alias(ORDER_MONTH_COLUMN)
    (
        order_lines.select(*order_lines.columns, month)
        .sortWithinPartitions(ORDER_MONTH_COLUMN)
        .write.mode("errorifexists")
        .partitionBy(ORDER_MONTH_COLUMN)
        .parquet(target)
    )
