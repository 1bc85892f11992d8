"""Deduplicate a history by key, partitioned by wallet with a size-based partition count.

Aggregates and windows use at most the session's shuffle partition count, and fewer partitions if
the rows compress well, so each task's sort would grow with the history. After repartitioning, all
per-wallet operations run on partitions of a fixed size and need no further shuffle.

A wallet with many tokens and a long history may exceed one partition even after deduplication.
``large_wallet_condition`` identifies those wallets so they can be partitioned by series instead.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.distributed.joins import find_hot_keys
from tidemark.distributed.newest import RECENCY_ORDER, last_by, newest
from tidemark.session import get_max_shuffle_partitions

ROWS_PER_TASK = 500_000
# Hash partitioning only balances if each wallet is smaller than the target partition size.
MIN_WALLETS_PER_TASK = 4
# Maximum rows a scan task may sort before a shuffle. A byte limit cannot enforce this:
# Parquet row groups are never split, and repeated values compress to almost nothing.
MAX_ROWS_PER_READER = 2_000_000
BUCKETED = "bucketed_by_wallet"
BY_WALLET = ("wallet",)


def latest_by_wallet(
    snapshots: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Apply ``newest`` to a history of any size. ``keys`` must include the wallet."""
    return latest_repartitioned(
        snapshots, keys, columns, BY_WALLET, estimate_partition_count(snapshots)
    )


def latest_repartitioned(
    snapshots: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    partition_cols: Sequence[str],
    num_partitions: int,
) -> DataFrame:
    """Apply ``newest``, repartitioning by ``partition_cols``, a subset of ``keys``.

    ``num_partitions`` is the result of ``estimate_partition_count(snapshots)``.
    """
    required_cols = list(dict.fromkeys((*RECENCY_ORDER, *columns)))
    latest_df = _reduce_by_key(
        snapshots,
        keys,
        RECENCY_ORDER,
        lambda subset: newest(subset, keys, required_cols),
        partition_cols,
        num_partitions,
    )
    return latest_df.select(*keys, *columns)


def last_by_wallet(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Apply ``last_by`` to an input of any size. ``keys`` must include the wallet."""
    required_cols = list(dict.fromkeys((*order, *columns)))
    last_df = _reduce_by_key(
        df,
        keys,
        order,
        lambda subset: last_by(subset, keys, order, required_cols),
        BY_WALLET,
        estimate_partition_count(df),
    )
    return last_df.select(*keys, *columns)


def estimate_partition_count(df: DataFrame) -> int:
    """Return the target partition count for ``df``, or 0 if it should not be repartitioned.

    Only file-based inputs are counted. Others, such as a micro-batch, may be readable only once.
    """
    if df.isStreaming or any(BUCKETED in field.metadata for field in df.schema):
        return 0
    return math.ceil(df.count() / ROWS_PER_TASK) if df.inputFiles() else 0


def large_wallet_condition(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> Column | None:
    """Return a predicate for wallets that may have too many ``keys`` for one partition.

    Return None if there are no such wallets. A wallet's key count is bounded by its row count and
    by the cardinality of the non-wallet key columns.
    """
    if num_partitions * ROWS_PER_TASK <= MAX_ROWS_PER_READER:
        return None
    subkey_hash = F.xxhash64(*(key for key in keys if key not in BY_WALLET))
    if df.select(subkey_hash).distinct().count() <= _skew_row_threshold():
        return None
    wallet_hash = F.xxhash64(*BY_WALLET)
    hot_keys = find_hot_keys(
        df, wallet_hash, _skew_row_threshold(), num_partitions * MIN_WALLETS_PER_TASK
    )
    return wallet_hash.isin(list(hot_keys)) if hot_keys else None


def mark_bucketed(snapshots: DataFrame) -> DataFrame:
    """Mark snapshots as already bucketed by wallet, so they are not repartitioned."""
    return snapshots.withMetadata("id", {BUCKETED: True})


def _reduce_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    partition_cols: Sequence[str],
    num_partitions: int,
) -> DataFrame:
    """Apply ``reduce_fn``, which must return one row per key and accept its own output.

    AQE keeps one partition per core, so only higher counts need an explicit repartition. Hot
    wallets are pre-aggregated before repartitioning. So is the rest of the input if that at least
    halves the row count, which justifies the extra shuffle, and if the session has enough shuffle
    partitions for the result. If any input partition is too large to sort, rows are always
    shuffled before they are aggregated.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    has_oversized_partition = (
        num_partitions * ROWS_PER_TASK > MAX_ROWS_PER_READER
        and _has_oversized_input_partition(df)
    )
    if not has_oversized_partition:
        if num_partitions <= num_cores:
            return reduce_fn(df)
        reduced_partitions = _partition_count_after_combine(df, keys)
        if reduced_partitions <= min(
            num_partitions // 2, get_max_shuffle_partitions(spark)
        ):
            return (
                reduce_fn(df)
                if reduced_partitions <= num_cores
                else reduce_fn(df).repartition(reduced_partitions, *partition_cols)
            )
    key_hash = F.xxhash64(*partition_cols)
    if hot_keys := find_hot_keys(
        df, key_hash, _skew_row_threshold(), num_partitions * MIN_WALLETS_PER_TASK
    ):
        is_hot = key_hash.isin(list(hot_keys))
        hot_df = df.filter(is_hot)
        if has_oversized_partition:
            # A single key may hold all of a hot wallet's rows, so salt the keys too.
            salt = F.pmod(F.xxhash64(*order), F.lit(math.ceil(max(hot_keys.values()))))
            hot_df = hot_df.repartition(num_partitions, *keys, salt)
        reduced_df = reduce_fn(hot_df)
        df = df.filter(~is_hot).select(*reduced_df.columns).union(reduced_df)
    return reduce_fn(df.repartition(num_partitions, *partition_cols))


def _skew_row_threshold() -> int:
    """Return the row count above which a partition key is considered skewed."""
    return ROWS_PER_TASK // MIN_WALLETS_PER_TASK


def _has_oversized_input_partition(df: DataFrame) -> bool:
    """Return whether any input partition exceeds ``MAX_ROWS_PER_READER`` rows."""
    (max_rows,) = df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()
    return max_rows > MAX_ROWS_PER_READER


def _partition_count_after_combine(df: DataFrame, keys: Sequence[str]) -> int:
    """Estimate the partition count needed after a map-side combine on ``keys``."""
    distinct_keys = F.approx_count_distinct(F.xxhash64(*keys)).alias("distinct")
    (remaining_rows,) = (
        df.groupBy(F.spark_partition_id())
        .agg(distinct_keys)
        .agg(F.sum("distinct"))
        .first()
    )
    return math.ceil(remaining_rows / ROWS_PER_TASK)
