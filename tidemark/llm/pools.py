"""Distribute document chunks into bounded-size pools that are packed independently.

Each pool is a random sample of thousands of chunks, so it packs almost as well as the full corpus.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tidemark.distributed.checkpoints import checkpoint
from tidemark.distributed.joins import LookupJoin
from tidemark.session import get_max_shuffle_partitions

# An id (including null) with more rows than this would skew the pool that its rows hash to.
HOT_KEY_THRESHOLD = 100


def with_distribution_hash(df: DataFrame) -> DataFrame:
    """Add ``lot``, a hash of ``doc_id`` that is independent of the input partitioning.

    Hot keys are the exception: their rows are salted with their position in the input.
    """
    hashed_df = df.withColumn("lot", F.xxhash64("doc_id"))
    counts_df = hashed_df.groupBy("lot").count()
    hot_keys = LookupJoin(
        checkpoint(counts_df.filter(F.col("count") > HOT_KEY_THRESHOLD)), ["lot"]
    )
    if not hot_keys.count:
        return hashed_df
    # Sort so that row positions are deterministic across task retries.
    sorted_df = hashed_df.sortWithinPartitions(*df.columns)
    indexed_df = sorted_df.withColumn("position", F.monotonically_increasing_id())
    salted_hash = F.when(F.col("count").isNotNull(), F.xxhash64("lot", "position"))
    joined_df = hot_keys.join(indexed_df, spread_by="position", how="left")
    return joined_df.select(*df.columns, F.coalesce(salted_hash, "lot").alias("lot"))


def group_by_pool(df: DataFrame, num_pools: int) -> GroupedData:
    """Group chunks by ``pool``, derived from a hash of ``lot`` and ``start``, and drop ``lot``.

    Pools are assigned round-robin, because hash partitioning would load the tasks unevenly.
    """
    num_pools = max(num_pools, 1)
    pool_id = F.pmod(F.xxhash64("lot", "start"), F.lit(num_pools)).cast("int")
    num_tasks = min(num_pools, get_max_shuffle_partitions(df.sparkSession))
    pooled_df = (
        df.withColumn("pool", pool_id)
        .drop("lot")
        .repartitionById(num_tasks, F.col("pool"))
    )
    return pooled_df.groupBy("pool")
