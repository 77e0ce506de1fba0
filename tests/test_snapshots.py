"""Landing, replacing and loading snapshots, and what is kept across them. All rows are made up."""

import csv
import os
from datetime import date

import pytest
from pyspark.sql import functions as F
from vitrine.plans.scorecard import shop_scorecard
from vitrine.sinks import publish
from vitrine.sinks.period_table import PeriodTable


def published(frame):
    return sorted(map(str, frame.drop("report_month").collect()))


SHOP_ROWS = "shop_id string, am_id string"


def test_periods_follow_the_snapshots(spark, scratch):
    snapshots = {
        date(2018, 1, 3): [("s1", "a1"), ("s2", None), ("s3", "a3"), ("s4", "a4"), (None, "a9"), ("s1", "a1")],
        date(2018, 2, 3): [("s1", "a1"), ("s2", "a2"), ("s4", None)],
        date(2018, 3, 3): [("s1", "a5"), ("s2", "a2"), ("s3", "a3"), ("s4", None)],
    }
    table = PeriodTable(spark, f"{scratch}/history", "shop_id", "am_id")
    assert table.read().count() == 0
    for day, rows in snapshots.items():
        assert table.apply(spark.createDataFrame(rows, SHOP_ROWS), day)
    # A snapshot applied twice changes nothing, even with other rows.
    assert not table.apply(spark.createDataFrame([("s9", "a9")], SHOP_ROWS), date(2018, 2, 3))
    first, second, third = snapshots
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(
        [
            ("s1", "a1", first, third),
            ("s1", "a5", third, None),
            ("s2", None, first, second),
            ("s2", "a2", second, None),
            ("s3", "a3", first, second),
            ("s3", "a3", third, None),
            ("s4", "a4", first, second),
            ("s4", None, second, None),
        ],
        key=str,
    )
    days = [("s1", date(2018, 3, 2)), ("s1", third), ("s3", date(2018, 2, 20)), ("s2", date(2017, 1, 1)), (None, third)]
    credited = table.attach(spark.createDataFrame(days, "shop_id string, sold_on date"), "sold_on")
    assert {(r.shop_id, r.sold_on): r.am_id for r in credited.collect()} == dict(zip(days, ["a1", "a5", None, None, None], strict=True))


def test_snapshots_out_of_order_or_at_odds_stop_the_job(spark, scratch):
    table = PeriodTable(spark, f"{scratch}/history", "shop_id", "am_id")
    with pytest.raises(Exception, match="repeated shop_id"):
        table.apply(spark.createDataFrame([("s1", "a1"), ("s1", None)], SHOP_ROWS), date(2018, 2, 3))
    assert table.read().count() == 0
    table.apply(spark.createDataFrame([("s1", "a1")], SHOP_ROWS), date(2018, 2, 3))
    with pytest.raises(ValueError, match="older"):
        table.apply(spark.createDataFrame([], SHOP_ROWS), date(2018, 1, 3))
    table.apply(spark.createDataFrame([], SHOP_ROWS), date(2018, 3, 3))
    assert table.read().where(F.col("valid_to").isNull()).count() == 0
