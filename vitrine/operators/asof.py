"""As-of join: for each event, the latest record of its key that is not after it.

Events and records meet in day-sized pieces rather than row by row. Of a key's records of
one day only the last can be the latest, and all events of a day find the same record, so a
key brings at most two rows for each calendar day into the ordered window, however many
events or records it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_not_after(
    events: DataFrame, records: DataFrame, key: str, event_day: str, record_day: str, tie: str, carry: Sequence[str]
) -> DataFrame:
    """``events`` with the ``carry`` columns of their latest record.

    A record matches events with exactly its ``key`` and the same or a later day; the latest
    day wins, and on equal days the greatest ``tie``. Events without a match, a key or a day
    get nulls. ``_found`` says whether there was a record.
    """
    last = F.max(F.struct(tie, *[c for c in carry if c != tie])).alias("_record")
    dated = records.where(F.col(key).isNotNull() & F.col(record_day).isNotNull())
    per_day = dated.groupBy(key, F.col(record_day).alias("_day")).agg(last)
    asked = events.where(F.col(key).isNotNull() & F.col(event_day).isNotNull()).select(key, F.col(event_day).alias("_day")).distinct()
    line = per_day.withColumn("_asks", F.lit(False)).unionByName(asked.withColumn("_asks", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy(key).orderBy("_day", "_asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = line.withColumn("_record", F.last("_record", ignorenulls=True).over(so_far)).where("_asks")
    found = found.select(F.col(key).alias("_key"), "_day", "_record")
    joined = events.join(found, (F.col(key) == F.col("_key")) & (F.col(event_day) == F.col("_day")), "left")
    return joined.select(*events.columns, F.col("_record").isNotNull().alias("_found"), *[F.col(f"_record.{c}").alias(c) for c in carry])
