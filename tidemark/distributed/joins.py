"""Skew-aware joins that check size before broadcasting and salt hot keys."""

import math
import operator
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructField

from tidemark.session import get_max_shuffle_partitions, get_size_setting_bytes

FIELD_OVERHEAD_BYTES = 16
# Hash partitioning only balances if each salt bucket is smaller than an average partition.
SALTS_PER_SHARE = 4
# Each key sets a few bits in a 64-bit Bloom filter slot. A full slot has 1 in 30 false positives.
BITS_PER_KEY, MAX_KEYS_PER_SLOT = 3, 8


class LookupJoin:
    """The lookup side of a join. It has few rows per key, while the fact side may be skewed.

    The lookup's size is estimated once. If it fits ``spark.sql.autoBroadcastJoinThreshold``, it is
    broadcast. Otherwise the fact keys are counted and both sides are shuffled, with each hot key
    salted in proportion to its row count. Only lookup rows for hot keys are replicated.
    Estimating the size evaluates the lookup, so checkpoint it first if it is expensive.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self.rows = rows
        self.keys = list(keys)

    @property
    def count(self) -> int:
        """The number of lookup rows."""
        return self._measures["count"]

    @property
    def size(self) -> int:
        """The estimated in-memory size of the lookup, in bytes."""
        return self._measures["size"] or 0

    @cached_property
    def _measures(self) -> Row:
        row_bytes = reduce(operator.add, map(_field_bytes, self.rows.schema))
        return self.rows.agg(
            F.count("*").alias("count"), F.sum(row_bytes).alias("size")
        ).first()

    def join(self, facts: DataFrame, spread_by: str, how: str = "inner") -> DataFrame:
        """Join ``facts``, as the left side, to the lookup.

        ``spread_by`` is the ``facts`` column used to derive the salt. It should vary within a key.
        """
        if self.size <= broadcast_limit(facts.sparkSession):
            return facts.join(F.broadcast(self.rows), self.keys, how)
        return self.join_shuffled(facts, spread_by, how)

    def join_shuffled(
        self, facts: DataFrame, spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Like ``join``, but always shuffle, to distribute output much larger than either input."""
        salt_counts = self._salts_of_hot_keys(facts)
        if salt_counts is None:
            return facts.join(self.rows.hint("merge"), self.keys, how)

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            joined = df.join(
                F.broadcast(salt_counts), self.key_hash() == F.col("_hot"), "left"
            )
            return joined.withColumn("_salt", salt).drop(*salt_counts.columns)

        num_salts = F.coalesce("_salts", F.lit(1))
        salted_facts = add_salt(facts, F.pmod(F.hash(spread_by), num_salts))
        salted_lookup = add_salt(
            self.rows, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_facts.join(
            salted_lookup.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")

    def _salts_of_hot_keys(self, facts: DataFrame) -> DataFrame | None:
        hot_keys = find_hot_keys(facts, self.key_hash())
        if not hot_keys:
            return None
        salt_counts = [
            math.ceil(SALTS_PER_SHARE * skew_ratio) for skew_ratio in hot_keys.values()
        ]
        salt_map = F.map_from_arrays(
            F.lit(list(hot_keys)).cast("array<long>"), F.lit(salt_counts)
        )
        single_row_df = facts.sparkSession.range(1, numPartitions=1)
        return single_row_df.select(F.explode(salt_map).alias("_hot", "_salts"))

    def key_hash(self) -> Column:
        """Hash the join keys, cast to the lookup's types so that both sides hash consistently."""
        types = (self.rows.schema[key].dataType for key in self.keys)
        return F.xxhash64(
            *(F.col(key).try_cast(dtype) for key, dtype in zip(self.keys, types))
        )


def mark_candidates(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    spread_by: str,
    **bounds: Column,
) -> DataFrame:
    """Add ``flag_col``, true for all ``facts`` matching ``lookup_df`` and a few false positives.

    The keys are packed into a Bloom filter, which can be broadcast even when the keys far exceed
    the broadcast threshold, avoiding a shuffle of the facts. ``bounds`` are extra aggregates to
    add. They cover the lookup rows for a fact's own key and for the few keys that share its slot.
    """
    key_hash = F.col("_key")
    one = F.lit(1).cast("bigint")
    hashed_lookup = lookup_df.withColumn("_key", F.xxhash64(*keys))
    (num_keys,) = hashed_lookup.agg(F.approx_count_distinct(key_hash)).first()
    max_broadcast_slots = broadcast_limit(facts.sparkSession) // (
        FIELD_OVERHEAD_BYTES * (2 + len(bounds))
    )
    num_slots = max(max_broadcast_slots, num_keys // MAX_KEYS_PER_SLOT + 1)
    slot = F.pmod(F.shiftright(key_hash, 6 * BITS_PER_KEY), F.lit(num_slots))
    bit_positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_KEY)
    )
    bit_masks = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    key_mask = reduce(lambda a, b: a.bitwiseOR(b), bit_masks)
    bloom_filter = hashed_lookup.groupBy(slot.alias("_slot")).agg(
        F.bit_or(key_mask).alias("_bits"),
        *(bound.alias(name) for name, bound in bounds.items()),
    )
    hashed_facts = facts.withColumn(
        "_key", LookupJoin(lookup_df, keys).key_hash()
    ).withColumn("_slot", slot)
    if num_slots == max_broadcast_slots:
        joined = hashed_facts.join(F.broadcast(bloom_filter), "_slot", "left")
    else:
        joined = LookupJoin(bloom_filter, ["_slot"]).join_shuffled(
            hashed_facts, spread_by, "left"
        )
    might_contain = F.col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    return joined.withColumn(flag_col, might_contain).drop("_key", "_slot", "_bits")


def find_hot_keys(
    df: DataFrame, key_hash: Column, min_rows: int = 0, min_partitions: int = 1
) -> dict[int, float]:
    """Map each hot key's hash to its skew ratio: its row count over the average partition size.

    A key is hot if its row count exceeds both that average and ``min_rows``. There are fewer hot
    keys than partitions, so the result is small enough to broadcast.
    """
    num_partitions = max(get_max_shuffle_partitions(df.sparkSession), min_partitions)
    counts = df.select(key_hash.alias("key")).rollup("key").count()
    top_counts = dict(
        counts.orderBy(F.desc("count"), F.asc_nulls_first("key")).take(num_partitions)
    )
    avg_rows = top_counts.pop(None, 0) / num_partitions
    return {
        key: count / avg_rows
        for key, count in top_counts.items()
        if count > max(avg_rows, min_rows)
    }


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes; negative if broadcasting is disabled."""
    return get_size_setting_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several summaries, each with at most one row, into a single row."""
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), summaries)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def _field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, StringType
    ):
        return F.lit(FIELD_OVERHEAD_BYTES)
    content_bytes = F.octet_length(F.col(field.name).cast("string"))
    return F.coalesce(content_bytes, F.lit(0)) + FIELD_OVERHEAD_BYTES
