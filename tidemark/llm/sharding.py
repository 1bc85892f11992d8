"""Shard assignment by jump consistent hashing, using only native Spark expressions.

Each key seeds a pseudorandom sequence of increasing shard numbers and is assigned the last one
below the shard count. No hash ring is needed, and adding a shard moves only the keys it receives.
See Lamping and Veach, "A fast, minimal memory, consistent hash algorithm", 2014.
"""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The multiplier and the modulus of the published algorithm's linear congruential generator.
MULTIPLIER = Decimal(2862933555777941757)
MODULUS = Decimal(2**64)
# Hashing into n shards takes about ln(n) jumps. Exceeding this limit raises an error.
MAX_JUMPS = 128
BLOCKS_PER_TASK = 16


def jump_hash(seed: Column, shards: int) -> Column:
    """Map a 64-bit seed to a shard number from 0 to ``shards - 1``."""
    if not 1 <= shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    def advance_rng(state: Column) -> Column:
        """Return the next generator state. Uses decimals because long overflow raises an error."""
        return F.pmod(state * F.lit(MULTIPLIER) + 1, F.lit(MODULUS)).cast(
            "decimal(20,0)"
        )

    def build_accumulator(state: Column, shard: Column, target: Column) -> Column:
        shard_fields = shard.cast("long").alias("shard"), target.cast("long").alias(
            "target"
        )
        return F.struct(advance_rng(state).alias("state"), *shard_fields)

    def jump(acc: Column, _: Column) -> Column:
        random_value = F.call_function("div", acc["state"], F.lit(2**33)) + 1
        target = F.floor((acc["target"] + 1) * (float(2**31) / random_value))
        next_acc = build_accumulator(acc["state"], acc["target"], target)
        return F.when(acc["target"] < shards, next_acc).otherwise(acc)

    def extract_shard(acc: Column) -> Column:
        limit_error = F.raise_error("the jump hash did not settle")
        return (
            F.when(acc["target"] < shards, limit_error)
            .otherwise(acc["shard"])
            .cast("int")
        )

    initial = build_accumulator(seed.cast("decimal(20,0)"), F.lit(0), F.lit(0))
    return F.aggregate(
        F.array_repeat(F.lit(0), min(shards, MAX_JUMPS)), initial, jump, extract_shard
    )


def shard_of(key: str, shards: int) -> Column:
    """Return the shard for a key column. Keys are hashed as strings; all nulls share a shard."""
    return jump_hash(F.xxhash64(F.col(key).cast("string")), shards)


def assign_shards(
    df: DataFrame, shards: int, key: str = "doc_id", tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot``, the zero-based row index within a shard.

    Slots are ordered by a hash of ``key`` and ``tie_breakers``, giving a pseudorandom order that is
    independent of the input layout. Rows with the same key share a shard, and rows that also match
    on ``tie_breakers`` get adjacent slots. ``df`` is scanned twice.

    Shards are split into hash-range blocks and numbered per block, so no task needs a whole shard.
    """
    shard = shard_of(key, shards).alias("shard")
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_bits = math.ceil(n_partitions * BLOCKS_PER_TASK / shards).bit_length()
    sort_hash = F.xxhash64(key, *tie_breakers)
    sharded = df.select(
        F.struct("*").alias("row"),
        shard,
        F.shiftright(sort_hash, 64 - block_bits).alias("block"),
        F.struct(sort_hash, key, *tie_breakers).alias("rank"),
    )
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("block"))
    block_offsets = (
        sharded.groupBy("shard", "block")
        .count()
        .select("shard", "block", (running_count - F.col("count")).alias("first_slot"))
    )
    block_row_number = F.row_number().over(
        Window.partitionBy("shard", "block").orderBy("rank")
    )
    output_row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return (
        # Broadcasts at most 2 * (shards + n_partitions * BLOCKS_PER_TASK) small rows for any input.
        sharded.join(F.broadcast(block_offsets), ["shard", "block"])
        .withColumn("slot", F.col("first_slot") + block_row_number - 1)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def moves(
    df: DataFrame, shards: int, new_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return ``key``, ``shard`` and ``new_shard`` for each row that resharding would reassign."""
    old_shard = shard_of(key, shards)
    new_shard = shard_of(key, new_shards)
    assignments = df.select(key, old_shard.alias("shard"), new_shard.alias("new_shard"))
    return assignments.filter("shard != new_shard")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new path as Parquet, partitioned by shard.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
