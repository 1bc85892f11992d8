"""Select the latest row per key, using partial aggregation before the shuffle."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Order by observation time, breaking ties by insertion order.
RECENCY_ORDER = ("queried_at", "id")


def recency() -> Column:
    """Pack ``(queried_at, id)`` into a single order-preserving numeric sort key.

    Spark uses hash aggregation for numbers, whereas a struct forces a sort of the whole input.
    """
    return F.unix_micros("queried_at").cast("decimal(19,0)") * F.lit(
        Decimal(2**64)
    ) + F.col("id")


def newest(
    snapshots: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``keys`` and ``columns`` from the latest snapshot per key."""
    if any(isinstance(snapshots.schema[name].dataType, StringType) for name in columns):
        return last_by(snapshots, keys, RECENCY_ORDER, columns)
    agg_exprs = [
        (F.max(name) if name == "queried_at" else F.max_by(name, "_recency")).alias(
            name
        )
        for name in columns
    ]
    return snapshots.withColumn("_recency", recency()).groupBy(*keys).agg(*agg_exprs)


def last_by(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``keys`` and ``columns`` from the last row per key, as ordered by ``order``."""
    fields = [*order, *(name for name in columns if name not in order)]
    last_df = df.groupBy(*hash_prefixed_keys(keys)).agg(
        F.max(F.struct(*fields)).alias("_last")
    )
    return last_df.select(
        *keys, *(F.col("_last")[name].alias(name) for name in columns)
    )


def hash_prefixed_keys(keys: Sequence[str]) -> list[Column | str]:
    """Prefix the grouping keys with their hash to speed up sort-based aggregation.

    The groups are unchanged, but the sort can distinguish them without comparing long addresses.
    """
    return [F.xxhash64(*keys).alias("_hash"), *keys]
