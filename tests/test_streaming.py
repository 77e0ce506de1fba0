"""Streams over landed files: batch boundaries and restarts do not change results."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from vitrine.streaming import incremental_merge, order_stream
from vitrine.sources.tables import read_table


def _land_in_parts(spark, tables_dir, folder, parts):
    """Write order lines in landing order as ``parts`` files, oldest first."""
    lines = read_table(spark, tables_dir, "order_lines").orderBy("synced_at", "line_id").collect()
    size = (len(lines) + parts - 1) // parts
    schema = read_table(spark, tables_dir, "order_lines").schema
    paths = []
    for i in range(parts):
        chunk = lines[i * size : (i + 1) * size]
        path = os.path.join(folder, f"part-{i:03d}")
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _files_of(paths, target):
    os.makedirs(target, exist_ok=True)
    for path in paths:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(target, f"{os.path.basename(path)}-{name}"))


def test_streams_are_batch_independent_and_restartable(spark, sf0001, scratch):
    parts = _land_in_parts(spark, sf0001, os.path.join(scratch, "parts"), 6)
    whole = os.path.join(scratch, "whole")
    _files_of(parts, whole)

    runners = (
        (order_stream.run_closed_month_order_counts, ["sale_month"]),
        (order_stream.run_daily_valid_gmv, ["sale_date"]),
        (order_stream.run_seller_month_gmv, ["seller_id", "sale_month"]),
    )
    for run, _ in runners:
        one_batch = order_stream.run_to_end(run(spark, whole, os.path.join(scratch, run.__name__, "a")))
        many = order_stream.run_to_end(
            run(spark, whole, os.path.join(scratch, run.__name__, "b"), max_files_per_trigger=1)
        )
        # A stop after half the files, then a restart from the same checkpoint.
        growing = os.path.join(scratch, run.__name__, "landing")
        _files_of(parts[:3], growing)
        root = os.path.join(scratch, run.__name__, "c")
        order_stream.run_to_end(run(spark, growing, root, max_files_per_trigger=1))
        _files_of(parts[3:], growing)
        restarted = order_stream.run_to_end(run(spark, growing, root, max_files_per_trigger=2))
        expected = sorted(one_batch.collect())
        assert sorted(many.collect()) == expected, run.__name__
        assert sorted(restarted.collect()) == expected, run.__name__


def test_closed_month_count_drops_lines_landed_after_close(spark, sf0001, scratch):
    from vitrine.plans import history
    from vitrine.sources.tables import Marketplace

    counts = order_stream.run_to_end(
        order_stream.run_closed_month_order_counts(
            spark, os.path.join(sf0001, "order_lines.parquet"), os.path.join(scratch, "s")
        )
    )
    closed = history.restated_months(Marketplace.load(spark, sf0001)).where("closed_count > 0")
    got = {r["sale_month"]: r["order_count"] for r in counts.collect()}
    assert got == {r["sale_month"]: r["closed_count"] for r in closed.collect()}


def test_merge_resumes_after_a_stop(spark, sf0001, scratch):
    lines = read_table(spark, sf0001, "order_lines")
    stopped = os.path.join(scratch, "stopped")
    incremental_merge.merge_landing_days(spark, lines, stopped, max_steps=5)
    incremental_merge.merge_landing_days(spark, lines, stopped)
    again = incremental_merge.merge_landing_days(spark, lines, stopped)
    straight = os.path.join(scratch, "straight")
    last = incremental_merge.merge_landing_days(spark, lines, straight)
    assert again == last
    merged = incremental_merge.current_table(spark, stopped)
    assert sorted(merged.collect()) == sorted(incremental_merge.current_table(spark, straight).collect())
    assert merged.count() == lines.select("line_id").distinct().count()
    assert merged.groupBy("line_id").count().where(F.col("count") > 1).count() == 0


def test_daily_and_monthly_merge_steps_agree(spark, sf0001, scratch):
    lines = read_table(spark, sf0001, "order_lines").where(F.col("synced_at") < F.lit("2016-04-01"))
    daily = os.path.join(scratch, "daily")
    monthly = os.path.join(scratch, "monthly")
    incremental_merge.merge_landing_days(spark, lines, daily, step="day")
    incremental_merge.merge_landing_days(spark, lines, monthly)
    assert sorted(incremental_merge.current_table(spark, daily).collect()) == sorted(
        incremental_merge.current_table(spark, monthly).collect()
    )


def test_closed_rows_are_published_once_their_bound_has_passed(spark, sf0001, scratch):
    from vitrine.functions.periods import close_timestamp, day_bound_timestamp

    parts = _land_in_parts(spark, sf0001, os.path.join(scratch, "parts"), 4)
    landing = os.path.join(scratch, "landing")
    _files_of(parts, landing)
    lines = read_table(spark, sf0001, "order_lines")
    clock = lines.agg(F.max("synced_at")).first()[0]

    months = order_stream.run_closed_month_order_counts(spark, landing, os.path.join(scratch, "m"), 1)
    everything = order_stream.run_to_end(months)
    closed = order_stream.closed_rows(months)
    expected = everything.where(close_timestamp(F.col("sale_month")) <= F.lit(clock))
    assert sorted(closed.collect()) == sorted(expected.collect())
    assert closed.count() < everything.count()

    days = order_stream.run_daily_valid_gmv(spark, landing, os.path.join(scratch, "d"), 1)
    everything = order_stream.run_to_end(days)
    closed = order_stream.closed_rows(days)
    expected = everything.where(day_bound_timestamp(F.col("sale_date"), 4) <= F.lit(clock))
    assert sorted(closed.collect()) == sorted(expected.collect())


def test_lines_landing_later_on_a_merged_day_are_merged(spark, sf0001, scratch):
    schema = read_table(spark, sf0001, "order_lines").schema

    def landed(line, time, gmv="1"):
        return (line, "o", "2018-01-02 10:00:00", "paid", "NEW", "s", "u", gmv, datetime.fromisoformat(f"2018-01-02T{time}"))

    morning = [landed(1, "09:00:00"), landed(2, "12:00:00")]
    later = [landed(3, "12:00:00"), landed(4, "15:00:00"), landed(1, "16:00:00", "2")]
    for step in ("day", "month"):
        root = os.path.join(scratch, step)
        for rows in (morning, morning + later, morning + later):
            incremental_merge.merge_landing_days(spark, spark.createDataFrame(rows, schema), root, step=step)
        merged = incremental_merge.current_table(spark, root).select("line_id", "gmv").collect()
        assert sorted(map(tuple, merged)) == [(1, "2"), (2, "1"), (3, "1"), (4, "1")]


def test_state_of_closed_months_goes(spark, sf0001, scratch):
    parts = _land_in_parts(spark, sf0001, os.path.join(scratch, "parts"), 12)
    landing = os.path.join(scratch, "landing")
    _files_of(parts, landing)
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    run = order_stream.run_closed_month_order_counts(spark, landing, os.path.join(scratch, "m"), 1)
    counts = order_stream.run_to_end(run)
    assert spark.conf.get(setting) == before
    operators = {op["operatorName"]: op for op in run.query.lastProgress["stateOperators"]}
    orders = operators["dedupeWithinWatermark"]
    assert any(name.startswith("rocksdb") for name in orders["customMetrics"])
    # Landing times span over two years; only the orders of the last months are still held.
    counted = sum(row["order_count"] for row in counts.collect())
    assert 0 < orders["numRowsTotal"] < counted / 3
