"""Commission rates, checks of a new snapshot, and the newer reports on dirty tables."""

from dataclasses import replace
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from vitrine.plans import commissions, follow_up, jobs, sellers
from vitrine.sources.snapshot_check import UnsoundSnapshotError, compare_snapshots, require_sound_snapshot
from vitrine.sources.tables import Marketplace


def test_commission_rates(spark):
    rates = {"0.2": "20.05", "0,2": "20.05", "20%": "20.05", "1": "100.25", "100%": "100.25", "0": "0.00", "0.125%": "0.13"}
    rates |= {rate: None for rate in ("1.01", "101%", "99999999", "x", "", ".2", "-0.2", "20 %", None)}
    rows = spark.createDataFrame([(r, Decimal("100.25")) for r in rates], "rate string, gmv decimal(28,2)")
    found = {r.rate: r.owed for r in rows.select("rate", commissions.commission_of(F.col("gmv"), F.col("rate")).alias("owed")).collect()}
    assert found == {r: owed and Decimal(owed) for r, owed in rates.items()}


def test_halves_of_a_cent_round_away_from_zero(spark):
    rows = spark.createDataFrame([(Decimal("0.10"),), (Decimal("-0.10"),), (Decimal("0.30"),)], "gmv decimal(28,2)")
    for rate in ("0.05", "5%"):
        owed = [r[0] for r in rows.select(commissions.commission_of(F.col("gmv"), F.lit(rate))).collect()]
        assert owed == [Decimal("0.01"), Decimal("-0.01"), Decimal("0.02")]


def test_unsound_snapshots_stop_the_report(spark, odd):
    old = Marketplace.load(spark, odd)
    with pytest.raises(UnsoundSnapshotError, match="order_lines': 'stale'"):
        require_sound_snapshot(old, old)
    grown = replace(
        old,
        products=old.products.unionByName(old.products.limit(1).withColumn("product_id", F.lit("new"))),
        order_lines=old.order_lines.unionByName(old.order_lines.limit(1).withColumn("line_id", F.lit(-1).cast("bigint"))),
    )
    require_sound_snapshot(grown, old)
    with pytest.raises(UnsoundSnapshotError, match="'shops': 'shrunk'"):
        require_sound_snapshot(replace(grown, shops=old.shops.where("shop_id > '8'")), old)
    for row in compare_snapshots(grown, old).collect():
        keys = getattr(grown, row.extract).select(grown_key(row.extract)).distinct().count()
        assert row.added + row.changed + row.unchanged == keys


def grown_key(extract):
    return {"managers": "am_id", "shops": "shop_id", "products": "product_id", "order_lines": "line_id"}[extract]


@pytest.mark.parametrize(
    ("name", "sql"),
    [
        ("seller_value_segments", sellers.SELLER_VALUE_SEGMENTS_SQL),
        ("stale_listings_by_shop", follow_up.STALE_LISTINGS_BY_SHOP_SQL),
        ("shop_commission_statements", commissions.SHOP_COMMISSION_STATEMENTS_SQL),
    ],
)
def test_reports_on_dirty_tables(spark, odd, name, sql):
    duck = duckdb.connect()
    for table in ("managers", "shops", "products", "order_lines"):
        duck.execute(f"CREATE VIEW {table} AS SELECT * FROM '{odd}/{table}.parquet'")
    expected = sorted((tuple(row) for row in duck.execute(sql).fetchall()), key=repr)
    assert sorted((tuple(row) for row in getattr(jobs, name)(spark, odd).collect()), key=repr) == expected
