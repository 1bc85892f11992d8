"""Current balance and daily close tables, maintained incrementally by upserting batches.

Each row stores the precedence of its source snapshot. An upsert takes the maximum per key, so it
is idempotent, independent of batch order and never rescans the history.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.distributed.newest import hash_prefixed_keys
from tidemark.functions.periods import day_bucket, utc_date
from tidemark.operators.batches import (
    PRECEDENCE,
    WINNER_SCHEMA,
    incoming_snapshots,
    stored_snapshots,
    winners,
)
from tidemark.operators.closes import BY_SYMBOL
from tidemark.sources.tables import DATE, Dates, KeyedTable, Table
from tidemark.sources.versions import ALL_IDS

# Table version and previous balance, set if the last merge that processed the row changed it.
CHANGE_SCHEMA = "changed_in bigint, old_balance decimal(37,18)"
# Partition column of the current balances table, and the metadata key for its shard count.
SHARD, SHARDS = "shard", "shards"
WALLETS_PER_SHARD = 25_000
# Stored closes compress so well in a shuffle that sizing by bytes would put millions in each task.
CLOSES_PER_TASK = 250_000


class UpsertTable(Table):
    """A table holding the highest-precedence snapshot for each combination of ``keys``."""

    keys: Sequence[str]

    def build(self, snapshots: DataFrame, **notes: Any) -> None:
        """Rebuild the table from the snapshot history."""
        latest_df = winners(self._with_keys(stored_snapshots(snapshots)), self.keys)
        change_columns = {"changed_in": F.lit(None), "old_balance": F.lit(None)}
        self.replace(latest_df.withColumns(change_columns), **notes)

    def apply(self, batches: DataFrame) -> DataFrame:
        """Upsert ``batches`` and return all rows with their ``old_balance`` and ``action``.

        The action is ``inserted`` for a new key, ``updated`` if a different snapshot now takes
        precedence (even one with identical values), and ``kept`` otherwise.
        """
        version = self.versions.number + 1
        is_changed = F.col("changed_in").eqNullSafe(version)
        updates_df = self._with_keys(incoming_snapshots(batches)).withColumns(
            {"changed_in": F.lit(version), "old_balance": F.lit(None)}
        )

        def deduplicate(df: DataFrame) -> DataFrame:
            # Ties go to the existing row, so replaying a snapshot is not reported as an update.
            record = F.struct(
                *PRECEDENCE, (~is_changed).alias("stays"), "token_address", "balance"
            )
            old_balance = F.max(F.when(~is_changed, F.col("balance")))
            return (
                df.groupBy(*hash_prefixed_keys(self.keys))
                .agg(F.max(record).alias("winner"), old_balance.alias("old_balance"))
                .select(*self.keys, "winner.*", "old_balance")
                .withColumn("changed_in", F.when(~F.col("stays"), version))
            )

        self.merge(updates_df, deduplicate)
        old_balance = F.when(is_changed, F.col("old_balance")).otherwise(
            F.col("balance")
        )
        action = F.when(~is_changed, "kept").when(old_balance.isNull(), "inserted")
        return self.read().select(
            *self.keys,
            "token_address",
            "balance",
            "queried_at",
            old_balance.alias("old_balance"),
            action.otherwise("updated").alias("action"),
        )

    def _with_keys(self, snapshots: DataFrame) -> DataFrame:
        return snapshots


class CurrentBalances(UpsertTable, KeyedTable):
    """The current balance per wallet and symbol. Only the keys in a batch are rewritten.

    ``build`` hash-partitions the table by wallet, so an upsert scans only the shards containing
    the batch's wallets. A table created without ``build`` is not sharded.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"wallet string, symbol string, {WINNER_SCHEMA}, {CHANGE_SCHEMA}"
        super().__init__(spark, path, schema, BY_SYMBOL)

    def build(
        self, snapshots: DataFrame, shards: int | None = None, **notes: Any
    ) -> None:
        """Rebuild from the history, by default with one shard per ``WALLETS_PER_SHARD`` wallets."""
        if shards is None:
            (num_wallets,) = snapshots.agg(F.approx_count_distinct("wallet")).first()
            shards = max(math.ceil(num_wallets / WALLETS_PER_SHARD), 1)
        if shards < 1:
            raise ValueError(f"shards must be at least 1, not {shards}")
        super().build(snapshots, **notes, **{SHARDS: shards})

    def scan(self, dates: Dates = None) -> DataFrame:
        return super().scan(dates).drop(SHARD)

    def _scan_for(self, keys: DataFrame) -> DataFrame:
        existing_df = super()._scan_for(keys)
        if SHARD not in existing_df.columns:
            return existing_df
        affected_shards = keys.select(_shard(self.notes[SHARDS])).distinct().collect()
        return existing_df.filter(
            F.col(SHARD).isin([shard for (shard,) in affected_shards])
        )

    def _commit(
        self,
        df: DataFrame,
        replaced: list[str],
        notes: Mapping[str, Any],
        new_from: int | None,
    ) -> None:
        if shards := notes.get(SHARDS, self.notes.get(SHARDS)):
            sharded_df = df.withColumn(SHARD, _shard(shards)).hint("rebalance", SHARD)
            df = sharded_df.sortWithinPartitions(SHARD, *self.keys)
        super()._commit(df, replaced, notes, new_from)

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path, partitionBy=SHARD if SHARD in df.columns else None)


class DailyCloses(UpsertTable):
    """The close per wallet, symbol and UTC day. Only days with incoming snapshots are rewritten."""

    keys = (*BY_SYMBOL, "day")

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"wallet string, symbol string, day timestamp, {WINNER_SCHEMA}, {CHANGE_SCHEMA}"
        super().__init__(spark, path, schema, dated_by="day", sorted_by=BY_SYMBOL)

    def merge(
        self, df: DataFrame, combine: Callable[[DataFrame], DataFrame], **notes: Any
    ) -> None:
        """Merge ``df`` into the affected days, shuffling the existing closes only once.

        Range partitioning by day, wallet and symbol co-locates matching keys and also gives a good
        file layout. ``df`` is pre-aggregated so that a hot key cannot skew its partition.
        """
        dates = self.dates_of(df)
        updates_df = self._conform(combine(self._conform(df)))
        existing_df = self.read(dates)
        n_tasks = (existing_df.count() + df.count()) // CLOSES_PER_TASK + 1
        all_df = existing_df.unionByName(updates_df).repartitionByRange(
            n_tasks, "day", *BY_SYMBOL
        )
        merged_df = self._conform(combine(all_df)).withColumn(
            DATE, utc_date(F.col("day"))
        )
        sorted_df = merged_df.sortWithinPartitions(DATE, *self.sorted_by)
        new_from = None if self.versions.folders else ALL_IDS
        self._commit(sorted_df, self._folders_of(dates), notes, new_from)

    def _with_keys(self, snapshots: DataFrame) -> DataFrame:
        return snapshots.withColumn("day", day_bucket(F.col("queried_at")))


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("wallet"), F.lit(shards)).cast("int")
