"""Jobs whose tasks stay small however large the tables are."""

import os

from pyspark.sql import functions as F

from vitrine.operators import quality
from vitrine.plans import jobs
from vitrine.sources.tables import SCHEMAS, read_table
from vitrine.streaming import incremental_merge


def test_more_rows_are_deduplicated_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_A_TASK", 5)
    rows = [(None if i % 10 == 0 else i, "a") for i in range(50)]
    lines = spark.createDataFrame(rows * 2, "line_id bigint, sku string")
    deduped = quality.dedupe_order_lines(lines)
    assert deduped.rdd.getNumPartitions() == 21
    assert sorted(map(str, map(tuple, deduped.collect()))) == sorted(map(str, set(rows)))


def test_clean_and_quarantined_lines_are_tables_even_if_empty(spark, scratch):
    line = (1, "o", "2018-01-02 10:00:00", "paid", "NEW", "s", "u", "1.50", None)
    spark.createDataFrame([line], SCHEMAS["order_lines"]).write.parquet(f"{scratch}/order_lines.parquet")
    for name in ("managers", "shops", "products"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    assert jobs.quarantine_order_lines(spark, scratch, f"{scratch}/split").count() == 0
    assert spark.read.parquet(f"{scratch}/split/outcome=clean").count() == 1
    assert spark.read.parquet(f"{scratch}/split/outcome=quarantine").count() == 0


def test_sale_scores_do_not_compute_their_features_again(spark, sf0001):
    plan = jobs.listing_sale_propensity(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Relation" not in plan


def test_merging_new_lines_rewrites_no_month(spark, sf0001, scratch):
    lines = read_table(spark, sf0001, "order_lines").where(F.col("synced_at") < F.lit("2016-06-01"))
    incremental_merge.merge_landing_days(spark, lines, scratch)
    stored = spark.read.parquet(os.path.join(scratch, "table", "data"))
    assert stored.count() == lines.select("line_id").distinct().count()
    assert incremental_merge.current_table(spark, scratch).exceptAll(lines.distinct()).count() == 0
