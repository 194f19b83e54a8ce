"""Stable placement of rows on shards through a permutation-filled lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

TABLE_SIZE = 65_537


def fill_slots(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """Which shard (by index) owns each of ``size`` slots; ``size`` must be prime.

    Every shard prefers the slots in an order of its own: from a hashed start
    in hashed steps, which meets every slot as ``size`` is prime.  The shards
    take turns, each claiming its next slot that is still free.  Their shares
    thus differ by one slot at most, and adding or removing a shard moves few
    slots between the others.
    """
    if not 0 < len(set(shards)) == len(shards) <= size or any(size % k == 0 for k in range(2, int(size**0.5) + 1)):
        raise ValueError("shards must be distinct names, no more than the prime table size")
    place = [xxh64_intdigest(name, 1) % size for name in shards]
    step = [xxh64_intdigest(name, 2) % (size - 1) + 1 for name in shards]
    owner = [-1] * size
    for turn in range(size):
        shard = turn % len(shards)
        while owner[place[shard]] >= 0:
            place[shard] = (place[shard] + step[shard]) % size
        owner[place[shard]] = shard
    return owner


def slot_table(spark: SparkSession, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """The lookup table as rows ``(slot, shard)``."""
    return spark.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(fill_slots(shards, size))], "slot int, shard string"
    )


def assign_shards(rows: DataFrame, keys: Sequence[str], shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """Add ``shard`` to every row, chosen by a hash of its ``keys``.

    The table has ``size`` rows whatever the data's size, so it is broadcast,
    and no row is shuffled.  Equal keys meet on one shard; null keys count as
    a value.  A column named ``shard`` is replaced; all others stay.
    """
    table = slot_table(rows.sparkSession, shards, size).select(
        F.col("slot").alias("_slot"), F.struct("shard").alias("_owner")
    )
    slot = F.pmod(F.xxhash64(*keys), F.lit(size)).cast("int")
    placed = rows.withColumn("_key_slot", slot).join(F.broadcast(table), F.col("_key_slot") == F.col("_slot"))
    return placed.withColumn("shard", F.col("_owner.shard")).drop("_key_slot", "_slot", "_owner")
