"""Approximate active wallet counts from daily HyperLogLog sketches, mergeable over any range."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.periods import utc_date

SKETCH_SCHEMA = "token_address string, date date, sketch binary"
# 2^14 registers give a standard error of 0.8% in about 16 KB.
SKETCH_BITS = 14
TRAILING_DAYS = (1, 7, 30)


def daily_wallet_sketches(snapshots: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the wallets with a positive balance, per token and UTC date."""
    # Hash the wallet first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("wallet"), SKETCH_BITS)
    return (
        snapshots.filter(F.col("balance") > 0)
        .groupBy("token_address", utc_date(F.col("queried_at")).alias("date"))
        .agg(sketch.alias("sketch"))
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches by token and date. Repeated wallets are not double-counted."""
    return sketches.groupBy("token_address", "date").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )


def trailing_active_wallets(sketches: DataFrame) -> DataFrame:
    """Estimate trailing 1-, 7- and 30-day distinct wallets for each token and date with a sketch."""
    age = F.col("age")
    counts = (
        _estimate_distinct(F.when(age < days, F.col("sketch"))).alias(
            f"wallets_{days}d"
        )
        for days in TRAILING_DAYS
    )
    return (
        sketches.withColumn("age", F.explode(F.lit(list(range(max(TRAILING_DAYS))))))
        .withColumn("date", F.date_add("date", age))
        .groupBy("token_address", "date")
        .agg(F.min(age).alias("freshest"), *counts)
        .filter(F.col("freshest") == 0)
        .drop("freshest")
    )


def active_wallets_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct ``wallets`` per token from ``start_date`` to ``end_date``, inclusive."""
    in_range = sketches.filter(F.col("date").between(start_date, end_date))
    return in_range.groupBy("token_address").agg(
        _estimate_distinct(F.col("sketch")).alias("wallets")
    )


def _estimate_distinct(sketch: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))
