"""Merging landed order lines into a current order-lines table keyed by ``line_id``.

Landing batches are the UTC calendar days of ``synced_at``, merged in date order: a new
``line_id`` is inserted, an existing one is replaced by the incoming row with the latest
``synced_at``, and an identical copy changes nothing. Keeping, per ``line_id``, the row
with the latest ``synced_at`` gives the same table whichever way consecutive days are
grouped, so a merge step may take one landing day or all pending days of a landing
month (the default, which keeps the number of steps small when catching up).

The target is partitioned by order month (:class:`~vitrine.sinks.month_table.MonthTable`).
A step rewrites only the months that hold older copies of its incoming line ids, found with
a semi join on the ``line_id`` column alone. To other months it adds the incoming rows.
After the months are committed, a write-once progress marker records the last merged
day and landing time; the next run resumes at that time, so lines that land later on the
same day are merged too. Merging the same rows again changes nothing, so a stop anywhere
gives the same final table, and so does re-running days already merged.
"""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.periods import month_or_undated, utc_date
from vitrine.sinks.month_table import MonthTable
from vitrine.sources.storage import list_dir_names, read_text_file, write_text_file
from vitrine.sources.tables import SCHEMAS

_MARKER_DIGITS = 8


def _progress(spark: SparkSession, root: str) -> dict | None:
    markers = sorted(n for n in list_dir_names(spark, f"{root}/_progress") if n.endswith(".json"))
    if not markers:
        return None
    return json.loads(read_text_file(spark, f"{root}/_progress/{markers[-1]}")) | {"sequence": len(markers)}


def _target(spark: SparkSession, root: str) -> MonthTable:
    return MonthTable(spark, f"{root}/table", SCHEMAS["order_lines"])


def latest_per_line(rows: DataFrame) -> DataFrame:
    """One row per ``line_id``: the one with the latest ``synced_at`` (any copy on ties).

    ``max_by`` over a struct is a partial aggregate, so a hot ``line_id`` costs one row
    per task before the shuffle.
    """
    columns = [c for c in rows.columns if c != "line_id"]
    best = F.max_by(F.struct(*columns), F.col("synced_at"))
    return rows.groupBy("line_id").agg(best.alias("row")).select("line_id", *[F.col(f"row.{c}").alias(c) for c in columns])


def current_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The merged table as of the last completed step, or None before the first."""
    if _progress(spark, root) is None:
        return None
    return _target(spark, root).read().drop("report_month")


def _merge_step(spark: SparkSession, target: MonthTable, incoming: DataFrame, columns) -> None:
    month = month_or_undated(F.col("ordered_at")).alias("report_month")
    months = {r["report_month"] for r in incoming.select(month).distinct().collect()}
    if not months:
        return
    rows, rewritten = incoming.select(*columns), set()
    if target.committed_months():
        current = target.read()
        # A null id is in no join, so rows without one count as copies of each other here.
        copies = current.join(incoming.select("line_id"), current["line_id"].eqNullSafe(incoming["line_id"]), "left_semi")
        rewritten = {r["report_month"] for r in copies.select("report_month").distinct().collect()}
        if rewritten:
            rows = rows.unionByName(current.where(F.col("report_month").isin(list(rewritten))).select(*columns))
    merged = latest_per_line(rows).select(*columns, month)
    target.publish(merged, sorted(months | rewritten), count_rows=False, added=months - rewritten)


def merge_landing_days(
    spark: SparkSession,
    order_lines: DataFrame,
    root: str,
    max_steps: int | None = None,
    step: str = "month",
) -> date | None:
    """Merge all that landed since the last merged line into the table at ``root``.

    ``step`` is ``"day"`` (one landing day per step) or ``"month"`` (the pending days of
    one landing month per step). ``max_steps`` bounds the steps run, to spread a long
    catch-up over several runs. Returns the last merged day.
    """
    if step not in ("day", "month"):
        raise ValueError("step must be 'day' or 'month'")
    progress = _progress(spark, root)
    last_day = date.fromisoformat(progress["last_day"]) if progress else None
    pending = order_lines.where(F.col("synced_at").isNotNull())
    if progress:
        pending = pending.where(F.col("synced_at") >= F.timestamp_micros(F.lit(progress["last_synced_micros"])))
    day = utc_date(F.col("synced_at"))
    unit = day if step == "day" else F.trunc(day, "month")
    landed = F.unix_micros("synced_at")
    # The pending landing days or months with their last day and first and last landing
    # time, in order: bounded by the calendar, not by the data.
    units = sorted(
        tuple(row)
        for row in pending.groupBy(unit.alias("unit"))
        .agg(F.max(day).alias("last_day"), F.min(landed).alias("begin"), F.max(landed).alias("end"))
        .collect()
    )
    sequence = progress["sequence"] if progress else 0
    target = _target(spark, root)
    for done, (_, step_last, begin, end) in enumerate(units):
        if max_steps is not None and done >= max_steps:
            break
        # A plain range, so that a scan skips files and row groups of other days.
        first, last = F.timestamp_micros(F.lit(begin)), F.timestamp_micros(F.lit(end))
        batch = order_lines.where((F.col("synced_at") >= first) & (F.col("synced_at") <= last))
        _merge_step(spark, target, batch, order_lines.columns)
        record = {"last_day": step_last.isoformat(), "last_synced_micros": end}
        while not write_text_file(spark, f"{root}/_progress/{sequence:0{_MARKER_DIGITS}d}.json", json.dumps(record)):
            sequence += 1
        sequence += 1
        last_day = step_last
    return last_day


INCREMENTAL_ORDER_LINES_MERGE_SQL = """
SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY synced_at DESC) = 1
"""
