"""Place rows on shards with a lookup table that changes little when shards do.

Every shard has its own preference order over the slots of a table whose size is
a prime number. The shards take turns, each claiming its most preferred free
slot, until the table is full. Shards thus hold equally many slots, give or take
one, and when a shard joins or leaves, few other slots change hands. Placing a
row is one hash and one lookup in the broadcast table, whose size is fixed.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65537


def fill_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The shard number that owns each slot. ``slots`` must be prime and at least ``len(shards)``."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be distinct, and there must be one at least")
    if slots < len(shards) or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime and no less than the number of shards")
    place = [zlib.crc32(f"place {s}".encode()) % slots for s in shards]
    step = [zlib.crc32(f"step {s}".encode()) % (slots - 1) + 1 if slots > 2 else 1 for s in shards]
    owner, free = [-1] * slots, slots
    while free:
        for shard in range(min(len(shards), free)):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            owner[place[shard]] = shard
            free -= 1
    return owner


def lookup_table(spark: SparkSession, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``slot`` and ``shard`` (its name) for every slot."""
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, slots)))), ",")
    names = F.split(F.lit("\n".join(shards)), "\n")
    return spark.range(1).select(F.posexplode(owners).alias("slot", "owner")).select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))


def place_rows(rows: DataFrame, key: Column, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with two more columns, ``slot`` and ``shard``, from a hash of ``key``.

    Equal keys share a shard; rows with a null key all go to one slot. Existing
    columns named ``slot`` or ``shard`` are replaced. Names hold no line feed.
    """
    rows = rows.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    return rows.join(F.broadcast(lookup_table(rows.sparkSession, shards, slots)), "slot").select(*[f"`{c}`" for c in rows.columns if c != "slot"], "slot", "shard")
