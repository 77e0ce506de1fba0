"""Streaming views of the order lines as they land.

Order lines land continuously (``synced_at`` is the landing time). Three Structured
Streaming jobs keep tables current as files arrive:

* distinct valid orders per sale month, counting only lines that landed before the
  month's report closed (00:00 UTC on day 5 of the next month);
* daily valid GMV and line counts, counting lines that landed within three days of the
  day's end;
* GMV and line counts per seller and month, each ``line_id`` counted once however many
  times it is exported, with no lateness bound.

Lateness rules are exact per-row predicates on ``synced_at``, so results do not depend
on how the stream is cut into micro-batches. Aggregates run in update mode with their
state in the query's checkpoint; each micro-batch upserts the changed keys into a
month-partitioned result table (:class:`~vitrine.sinks.month_table.MonthTable`),
rewriting only the months the batch touched. A restarted query resumes from its
checkpoint: Spark replays an unfinished batch, and replaying an upsert gives the same
table, so nothing is lost or counted twice.

State lives in RocksDB on the executors' disks, as the ids of counted lines and orders
outgrow memory. The month view forgets an order once no further line of it can count:
lines count only until their month closes, so those of one order land within a bounded
span of days. Line ids of the seller view are kept for good, as it has no lateness bound.

The month and day views also publish what has closed: each result row keeps the latest
landing time among its counted lines, the largest of those is the landing clock, and
after every micro-batch the rows whose bound the clock has passed are published to a
second table, ``closed``, month by month, republishing a month only when its closed
rows changed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.parsing import parse_amount
from vitrine.functions.periods import close_timestamp, day_bound_timestamp, month_start, text_date
from vitrine.operators.aggregates import AMOUNT_SUM_TYPE
from vitrine.operators.filters import is_valid_line
from vitrine.plans.sql_fragments import VALID_LINE, amount_of, month_start_of
from vitrine.sinks.month_table import MonthTable
from vitrine.sources.tables import SCHEMAS

# State on disk, of which each micro-batch saves only its changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Longest span of landing days among one order's lines that count for a month: the month
# itself and the days until it closes.
ORDER_SPAN_DAYS = 36

# Days after a sale day's end during which its lines still count in the daily view.
DAILY_GRACE_DAYS = 3


def order_lines_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order lines read as a stream from ``source``: a folder of landed Parquet files, or
    a single Parquet file."""
    reader = spark.readStream.schema(SCHEMAS["order_lines"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.isFile(path):
        # A file source watches folders; a one-character class turns the file's own
        # name into a pattern that matches it alone.
        source = f"{source[:-1]}[{source[-1]}]"
    return reader.parquet(source)


def upsert_months(table: MonthTable, updates: DataFrame, keys: Sequence[str]) -> None:
    """Replace, in the months ``updates`` touches, the rows whose ``keys`` it carries.

    ``updates`` holds ``report_month``, ``keys`` and the value columns of the table.
    """
    months = [r["report_month"] for r in updates.select("report_month").distinct().collect()]
    if not months:
        return
    current = table.read().where(F.col("report_month").isin(months))
    kept = current.join(updates.select("report_month", *keys), on=["report_month", *keys], how="left_anti")
    table.publish(kept.unionByName(updates.select(*current.columns)), months)


@dataclass(frozen=True)
class StreamRun:
    """A started stream, its result table and, for views with a lateness bound, the
    table of closed rows."""

    query: object
    table: MonthTable
    closed: MonthTable | None = None


def publish_closed(table: MonthTable, closed: MonthTable, bound: Callable[[], F.Column]) -> None:
    """Publish to ``closed`` the rows of ``table`` whose ``bound`` the landing clock (the
    latest ``last_landed`` in ``table``) has reached, for the months whose closed rows
    changed since the last publication."""
    current = table.read()
    clock = current.agg(F.max("last_landed")).first()[0]
    if clock is None:
        return
    now_closed = current.where(bound() <= F.lit(clock))
    before = closed.read()
    changed = now_closed.exceptAll(before).unionByName(before.exceptAll(now_closed)).select("report_month")
    months = sorted(r["report_month"] for r in changed.distinct().collect())
    if months:
        closed.publish(now_closed.where(F.col("report_month").isin(months)), months, count_rows=False)


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB; the session's settings stay."""
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _run(
    query_df: DataFrame,
    run: StreamRun,
    keys: Sequence[str],
    checkpoint: str,
    trigger_once: bool,
    bound: Callable[[], F.Column] | None = None,
) -> StreamRun:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            upsert_months(run.table, batch, keys)
        finally:
            batch.unpersist()
        if run.closed is not None and bound is not None:
            publish_closed(run.table, run.closed, bound)

    writer = query_df.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    with disk_state(run.table.spark):
        return StreamRun(writer.start(), run.table, run.closed)


def _table(spark: SparkSession, root: str, fields: Sequence[T.StructField]) -> MonthTable:
    return MonthTable(spark, root, T.StructType(list(fields)))


def closed_month_order_counts(lines: DataFrame, cutoff_day: int = 5) -> DataFrame:
    """Streaming plan: distinct valid orders per sale month among lines landed before
    the month closed, with the month as ``report_month``.

    An order is remembered until the landing clock has moved on by twice ORDER_SPAN_DAYS,
    so state holds the orders of the last months only. Lines must arrive roughly in landing
    order: one that comes ORDER_SPAN_DAYS behind the latest is taken for a late copy.
    """
    month = month_start(F.col("ordered_at"))
    counted = (
        lines.where(is_valid_line() & F.col("order_number").isNotNull())
        .select(month.alias("sale_month"), "order_number", "synced_at")
        .where(F.col("synced_at") < close_timestamp(F.col("sale_month"), cutoff_day))
    )
    return (
        counted.withWatermark("synced_at", f"{ORDER_SPAN_DAYS} days")
        .dropDuplicatesWithinWatermark(["sale_month", "order_number"])
        .groupBy("sale_month")
        .agg(F.count(F.lit(1)).alias("order_count"), F.max("synced_at").alias("last_landed"))
        .select(F.col("sale_month").alias("report_month"), "sale_month", "order_count", "last_landed")
    )


def daily_valid_gmv(lines: DataFrame, grace_days: int = DAILY_GRACE_DAYS) -> DataFrame:
    """Streaming plan: valid lines and GMV per sale day among lines landed before
    00:00 UTC of the day ``grace_days + 1`` days after the sale day."""
    day = text_date(F.col("ordered_at"))
    counted = (
        lines.where(is_valid_line())
        .select(day.alias("sale_date"), "gmv", "synced_at")
        .where(F.col("synced_at") < day_bound_timestamp(F.col("sale_date"), grace_days + 1))
    )
    return (
        counted.groupBy("sale_date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum(parse_amount(F.col("gmv"))), F.lit(0)).cast(AMOUNT_SUM_TYPE).alias("gmv"),
            F.max("synced_at").alias("last_landed"),
        )
        .withColumn("report_month", F.trunc("sale_date", "month"))
    )


def seller_month_gmv(lines: DataFrame) -> DataFrame:
    """Streaming plan: GMV and distinct lines per (seller, sale month), each ``line_id``
    counted at its first arrival only."""
    counted = (
        lines.where(is_valid_line() & F.col("seller_id").isNotNull())
        .dropDuplicates(["line_id"])
        .select("seller_id", month_start(F.col("ordered_at")).alias("sale_month"), "gmv")
    )
    return (
        counted.groupBy("seller_id", "sale_month")
        .agg(
            F.coalesce(F.sum(parse_amount(F.col("gmv"))), F.lit(0)).cast(AMOUNT_SUM_TYPE).alias("gmv"),
            F.count(F.lit(1)).alias("lines"),
        )
        .withColumn("report_month", F.col("sale_month"))
    )


MONTH_COUNT_FIELDS = (
    T.StructField("sale_month", T.DateType()),
    T.StructField("order_count", T.LongType()),
    T.StructField("last_landed", T.TimestampType()),
)
DAILY_FIELDS = (
    T.StructField("sale_date", T.DateType()),
    T.StructField("lines", T.LongType()),
    T.StructField("gmv", T.DecimalType(28, 2)),
    T.StructField("last_landed", T.TimestampType()),
)
SELLER_MONTH_FIELDS = (
    T.StructField("seller_id", T.StringType()),
    T.StructField("sale_month", T.DateType()),
    T.StructField("gmv", T.DecimalType(28, 2)),
    T.StructField("lines", T.LongType()),
)


def run_closed_month_order_counts(
    spark: SparkSession,
    source: str,
    output_root: str,
    max_files_per_trigger: int | None = None,
    trigger_once: bool = True,
    cutoff_day: int = 5,
) -> StreamRun:
    """Start the closed-month order count stream, with its result and closed tables."""
    run = StreamRun(
        None,
        _table(spark, f"{output_root}/table", MONTH_COUNT_FIELDS),
        _table(spark, f"{output_root}/closed", MONTH_COUNT_FIELDS),
    )
    plan = closed_month_order_counts(order_lines_stream(spark, source, max_files_per_trigger), cutoff_day)

    def bound() -> F.Column:
        return close_timestamp(F.col("sale_month"), cutoff_day)

    return _run(plan, run, ["sale_month"], f"{output_root}/_checkpoint", trigger_once, bound)


def run_daily_valid_gmv(
    spark: SparkSession,
    source: str,
    output_root: str,
    max_files_per_trigger: int | None = None,
    trigger_once: bool = True,
    grace_days: int = DAILY_GRACE_DAYS,
) -> StreamRun:
    """Start the daily GMV stream, with its result and closed tables."""
    run = StreamRun(
        None,
        _table(spark, f"{output_root}/table", DAILY_FIELDS),
        _table(spark, f"{output_root}/closed", DAILY_FIELDS),
    )
    plan = daily_valid_gmv(order_lines_stream(spark, source, max_files_per_trigger), grace_days)

    def bound() -> F.Column:
        return day_bound_timestamp(F.col("sale_date"), grace_days + 1)

    return _run(plan, run, ["sale_date"], f"{output_root}/_checkpoint", trigger_once, bound)


def run_seller_month_gmv(
    spark: SparkSession, source: str, output_root: str, max_files_per_trigger: int | None = None, trigger_once: bool = True
) -> StreamRun:
    """Start the seller-by-month GMV stream, with its result table."""
    run = StreamRun(None, _table(spark, f"{output_root}/table", SELLER_MONTH_FIELDS))
    plan = seller_month_gmv(order_lines_stream(spark, source, max_files_per_trigger))
    return _run(plan, run, ["seller_id", "sale_month"], f"{output_root}/_checkpoint", trigger_once)


def _view(table: MonthTable) -> DataFrame:
    frame = table.read()
    return frame.drop(*[c for c in ("report_month", "last_landed") if c in frame.columns])


def run_to_end(run: StreamRun) -> DataFrame:
    """Wait for an available-now query to finish and return its result table's rows."""
    run.query.awaitTermination()
    if run.query.exception() is not None:
        raise run.query.exception()
    return _view(run.table)


def closed_rows(run: StreamRun) -> DataFrame:
    """The rows a stream has published as closed."""
    return _view(run.closed)


_MONTH = month_start_of("ordered_at")
_DAY = "CAST(substr(ordered_at, 1, 10) AS DATE)"

STREAM_CLOSED_MONTH_ORDER_COUNT_SQL = f"""
SELECT {_MONTH} AS sale_month, CAST(count(DISTINCT order_number) AS BIGINT) AS order_count
FROM order_lines
WHERE {VALID_LINE} AND order_number IS NOT NULL
  AND epoch(synced_at) < epoch(CAST({_MONTH} + INTERVAL 1 MONTH + INTERVAL 4 DAY AS TIMESTAMP))
GROUP BY 1
"""

STREAM_DAILY_GMV_SQL = f"""
SELECT {_DAY} AS sale_date, CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum({amount_of('gmv')}), 0) AS DECIMAL(28,2)) AS gmv
FROM order_lines
WHERE {VALID_LINE} AND epoch(synced_at) < epoch(CAST({_DAY} + INTERVAL 4 DAY AS TIMESTAMP))
GROUP BY 1
"""

STREAM_SELLER_MONTH_GMV_SQL = f"""
WITH firsts AS (
    SELECT * FROM order_lines WHERE {VALID_LINE} AND seller_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY synced_at) = 1
)
SELECT seller_id, {_MONTH} AS sale_month, CAST(coalesce(sum({amount_of('gmv')}), 0) AS DECIMAL(28,2)) AS gmv,
       CAST(count(*) AS BIGINT) AS lines
FROM firsts GROUP BY ALL
"""
