"""A table that keeps how a value changed over time, built from dated snapshots.

Each snapshot holds the current value of every key. A period says from which snapshot on a
key had a value without a break, and which snapshot ended that: the first one with another
value or without the key. Periods still open are rewritten with each snapshot, ended ones
are written once, and a marker written last makes a snapshot's result visible, so a run
stopped half-way changes nothing and a snapshot applied twice is applied once.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.sources.storage import append_marker, read_markers


@dataclass(frozen=True)
class PeriodTable:
    """Periods of the text column ``value`` for each text ``key``, kept under ``root``."""

    spark: SparkSession
    root: str
    key: str
    value: str

    @property
    def _stored(self) -> T.StructType:
        names = ((self.key, T.StringType()), (self.value, T.StringType()), ("valid_from", T.DateType()), ("valid_to", T.DateType()))
        return T.StructType([T.StructField(*name) for name in names])

    def _applied(self) -> list[tuple[date, str]]:
        """Date and folder of each applied snapshot, in date order."""
        records = map(json.loads, read_markers(self.spark, f"{self.root}/_applied"))
        return sorted((date.fromisoformat(r["snapshot_date"]), r["run"]) for r in records)

    def _read(self, runs: list[str], state: str) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], self._stored)
        # Runs without a period in this state have no folder for it.
        stored = T.StructType([*self._stored.fields, T.StructField("run", T.StringType()), T.StructField("state", T.StringType())])
        rows = self.spark.read.schema(stored).option("basePath", f"{self.root}/data").parquet(*[f"{self.root}/data/run={run}" for run in runs])
        return rows.where(F.col("state") == state).select(*self._stored.fieldNames())

    def apply(self, snapshot: DataFrame, snapshot_date: date) -> bool:
        """Add the snapshot of a date; False when it was applied before.

        Snapshots come in date order; an older one than the latest raises. Rows without a
        key are left out, and a key that repeats with different values fails the job.
        """
        applied = self._applied()
        if snapshot_date in dict(applied):
            return False
        if applied and snapshot_date < applied[-1][0]:
            raise ValueError(f"snapshot {snapshot_date} is older than {applied[-1][0]}, which is applied")
        run = f"{snapshot_date.isoformat()}-{uuid.uuid4().hex[:8]}"
        periods = self._next_periods(self._read([r for _, r in applied[-1:]], "open"), snapshot, F.lit(snapshot_date))
        periods.write.mode("errorifexists").partitionBy("state").parquet(f"{self.root}/data/run={run}")
        append_marker(self.spark, f"{self.root}/_applied", json.dumps({"snapshot_date": snapshot_date.isoformat(), "run": run}))
        return True

    def _next_periods(self, held: DataFrame, snapshot: DataFrame, day: Column) -> DataFrame:
        """Open and newly ended periods after a snapshot."""
        # Structs keep null values apart from missing rows.
        value = F.struct(F.col(self.value).alias("value"))
        current = snapshot.where(F.col(self.key).isNotNull()).groupBy(self.key).agg(F.min(value).alias("now"), F.max(value).alias("other"))
        differs = F.raise_error(F.concat(F.lit(f"repeated {self.key} with different {self.value}: "), self.key))
        current = current.select(self.key, F.when(F.col("now") == F.col("other"), F.col("now")).otherwise(differs).alias("now"))
        held = held.select(self.key, F.struct(F.col(self.value).alias("value"), "valid_from").alias("held"))
        joined = held.join(current, self.key, "full")
        goes_on = F.col("held").isNotNull() & F.col("now").isNotNull() & F.col("held.value").eqNullSafe(F.col("now.value"))

        def period(state: str, value: str, first: Column, last: Column) -> Column:
            return F.struct(F.lit(state).alias("state"), F.col(value).alias(self.value), first.alias("valid_from"), last.cast("date").alias("valid_to"))

        ended = F.when(F.col("held").isNotNull() & ~goes_on, period("ended", "held.value", F.col("held.valid_from"), day))
        begun = F.when(goes_on, F.col("held.valid_from")).otherwise(day)
        still = F.when(F.col("now").isNotNull(), period("open", "now.value", begun, F.lit(None)))
        return joined.select(self.key, F.explode(F.array_compact(F.array(ended, still))).alias("period")).select(self.key, "period.*")

    def read(self) -> DataFrame:
        """All periods: key, value, valid_from and valid_to, null while a period is open."""
        runs = [run for _, run in self._applied()]
        return self._read(runs, "ended").unionByName(self._read(runs[-1:], "open"))

    def attach(self, rows: DataFrame, day: str) -> DataFrame:
        """``rows`` with the value that their key had on the date column ``day``.

        The value is null for rows outside all periods. A date belongs to the latest
        snapshot not after it.
        """
        periods = self.read().withColumnRenamed(self.key, "_key")
        inside = (F.col(self.key) == F.col("_key")) & (F.col("valid_from") <= F.col(day))
        inside &= F.col("valid_to").isNull() | (F.col(day) < F.col("valid_to"))
        return rows.join(periods, inside, "left").select(*rows.columns, self.value)
