"""Joins of the report, written so that hot keys and null keys cannot blow up a task.

Spark's adaptive execution re-checks every join side's size at run time and only then
turns a sort-merge join into a broadcast one; the explicit hint here is reserved for
lookups whose row count has been checked first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows, else unchanged.

    The count stops after ``max_rows + 1`` rows, so checking a large side costs little;
    beyond the bound the planner keeps its shuffle join.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def left_join_keep_unmatched(
    left: DataFrame, right: DataFrame, key: str, right_columns: list[str]
) -> DataFrame:
    """One-to-many left join that stays balanced when ``right`` has a hot key.

    A left outer join can only split skewed partitions of its left side, so a hot key on
    the many side would land in one task. Instead, the many side drives an inner join
    (splittable, or broadcast-free when the one side is small), and the left rows with no
    match are added back through an anti join against the right side's distinct keys.
    """
    matched = right.select(key, *right_columns).join(left, on=key, how="inner")
    right_keys = right.select(key).where(F.col(key).isNotNull()).distinct()
    unmatched = left.join(right_keys, on=key, how="left_anti")
    for column in right_columns:
        unmatched = unmatched.withColumn(column, F.lit(None).cast(right.schema[column].dataType))
    ordered = [*left.columns, *[c for c in right_columns if c not in left.columns]]
    return matched.select(*ordered).unionByName(unmatched.select(*ordered))


def left_join_skipping_null_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left`` left-joined to ``right`` on the text column ``key``, with null keys spread over tasks.

    Null keys never match, yet a shuffled join would hash every one of them into the same
    task; those rows are dealt by a hash of their other columns instead, and get nulls for
    ``right``'s columns. ``left`` is read once.
    """
    spread = F.concat(F.lit("null "), F.xxhash64(*[F.col(c) for c in left.columns]).cast("string"))
    dealt = left.withColumn("_dealt_by", F.coalesce(F.col(key), spread))
    lookup = right.withColumnRenamed(key, "_lookup_key")
    # A real key may read like a stand-in, so rows without a key are also kept from matching.
    matches = (F.col("_dealt_by") == F.col("_lookup_key")) & F.col(key).isNotNull()
    return dealt.join(lookup, matches, "left").drop("_dealt_by", "_lookup_key")
