"""Compares a landed snapshot with the one before, so that no report runs on stale or cut-off data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.sources.tables import TABLE_COLUMNS, Marketplace

#: The column that identifies a row of each extract.
KEYS = {"managers": "am_id", "shops": "shop_id", "products": "product_id", "order_lines": "line_id"}
#: Extracts that change every month, so an unchanged one was not exported anew.
GROWING = ("products", "order_lines")


class UnsoundSnapshotError(ValueError):
    """A snapshot is stale or has lost rows, so reports must not run on it."""


def compare_extract(new: DataFrame, old: DataFrame, name: str) -> DataFrame:
    """One row for the extract: its keys added, removed, changed and unchanged, and a verdict.

    A key is changed if its sets of distinct rows differ. Row order and repeated rows don't count.
    Raw order lines have no id, so there each distinct row is its own key.
    """
    columns = [column for column in TABLE_COLUMNS[name] if column in new.columns and column in old.columns]
    key = [KEYS[name]] if KEYS[name] in columns else columns
    sides = new.select(*columns, F.lit(True).alias("is_new")).unionByName(old.select(*columns, F.lit(False).alias("is_new")))
    rows = sides.groupBy(*columns).agg(F.bool_or("is_new").alias("in_new"), F.bool_or(~F.col("is_new")).alias("in_old"))
    keys = rows.groupBy(*key).agg(
        F.bool_or("in_new").alias("in_new"), F.bool_or("in_old").alias("in_old"), F.bool_and(F.col("in_new") & F.col("in_old")).alias("same")
    )
    counts = keys.agg(
        F.count_if(~F.col("in_old")).alias("added"),
        F.count_if(~F.col("in_new")).alias("removed"),
        F.count_if(F.col("in_new") & F.col("in_old") & ~F.col("same")).alias("changed"),
        F.count_if("same").alias("unchanged"),
    )
    stale = F.col("added") + F.col("removed") + F.col("changed") == 0
    verdict = F.when(stale, "stale").when(F.col("removed") > F.col("added"), "shrunk").otherwise("ok")
    return counts.select(F.lit(name).alias("extract"), "*", verdict.alias("verdict"))


def compare_snapshots(new: Marketplace, old: Marketplace) -> DataFrame:
    """compare_extract of each of the four extracts."""
    return reduce(DataFrame.unionByName, [compare_extract(getattr(new, name), getattr(old, name), name) for name in KEYS])


def require_sound_snapshot(new: Marketplace, old: Marketplace) -> None:
    """Stop with UnsoundSnapshotError if an extract shrank, or one that should grow is stale."""
    found = {row.extract: row.verdict for row in compare_snapshots(new, old).collect()}
    bad = {name: verdict for name, verdict in found.items() if verdict == "shrunk" or (verdict == "stale" and name in GROWING)}
    if bad:
        raise UnsoundSnapshotError(f"extracts not fit for a report: {bad}")
