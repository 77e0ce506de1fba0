"""Global ordering without funnelling rows through one task.

A 1-based position over a total order is usually written as ``row_number()`` over an
unpartitioned window, which moves every row into a single task. Here the rows are
range-partitioned on the order instead; each partition numbers its own rows, and the
partition sizes (one row per partition) give each partition its starting offset.

The range-partitioned rows feed two branches (sizes and numbering), and the range
boundaries come from a sample; computed twice, the two branches could disagree on which
partition a row is in. The partitioned rows are therefore checkpointed once to the
shared checkpoint folder and both branches read that copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.sources.storage import cut_lineage


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` with a 1-based ``name`` column following ``order`` (which must be total)."""
    ranged = cut_lineage(df.repartitionByRange(*order)).withColumn("_part", F.spark_partition_id())
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    numbered = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    return (
        numbered.join(F.broadcast(offsets), on="_part", how="inner")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_part", "_offset", "_local")
    )
