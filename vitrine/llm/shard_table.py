"""Even, stable placement of rows on shards through a permutation-filled lookup table.

The table has a prime number of slots. Each shard prefers the slots in an order of its own, and
the shards take turns claiming the best slot still free ("Maglev", NSDI 2016). All shards get
the same number of slots but for one, and a changed list of shards moves few rows. Rows find
their shard by one lookup in the broadcast table, which has TABLE_SLOTS rows however many rows
are placed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SLOTS = 65_537


def fill_table(shards: list[str], slots: int = TABLE_SLOTS) -> list[int]:
    """The number of the shard that claims each slot. slots is a prime above the shards' number."""
    if not shards or len(set(shards)) < len(shards) or slots < len(shards):
        raise ValueError("shards need different names and a slot each")
    places, strides = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        places.append(int.from_bytes(digest[:8], "big") % slots)
        strides.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)
    table = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while table[places[shard]] >= 0:
            places[shard] = (places[shard] + strides[shard]) % slots
        table[places[shard]] = shard
    return table


def place_rows(rows: DataFrame, key: str, shards: list[str], slots: int = TABLE_SLOTS) -> DataFrame:
    """rows with slot and shard, the name of the shard that a row belongs to.

    Equal keys share a shard. Rows without a key are spread by all their columns. Columns named
    slot and shard are replaced.
    """
    rows = rows.drop("slot", "shard")
    hashed = F.when(F.col(key).isNull(), F.xxhash64(*rows.columns)).otherwise(F.xxhash64(key))
    claimed = ",".join(map(str, fill_table(shards, slots)))
    table = rows.sparkSession.range(1).select(F.posexplode(F.split(F.lit(claimed), ",")).alias("slot", "number"))
    names = F.array(*map(F.lit, shards))
    table = table.select("slot", F.element_at(names, F.col("number").cast("int") + 1).alias("shard"))
    return rows.withColumn("slot", F.pmod(hashed, F.lit(slots)).cast("int")).join(F.broadcast(table), "slot").select(*rows.columns, "slot", "shard")
