"""Counts and totals over the stored history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.distributed.newest import RECENCY_ORDER, hash_prefixed_keys
from tidemark.functions.exact import Parts, exact_sum
from tidemark.functions.periods import utc_date
from tidemark.operators.closes import BY_TOKEN
from tidemark.operators.history import filter_recent


def list_wallets(snapshots: DataFrame) -> DataFrame:
    """Return the distinct wallets that have a snapshot, in ascending order."""
    return snapshots.select("wallet").distinct().orderBy("wallet")


def wallet_activity(snapshots: DataFrame) -> DataFrame:
    """Return each wallet's snapshot count and its first and last poll times."""
    return snapshots.groupBy("wallet").agg(
        F.count("*").alias("total_records"),
        F.min("queried_at").alias("first_query"),
        F.max("queried_at").alias("last_query"),
    )


def daily_volume(snapshots: DataFrame, now: datetime, days: int = 30) -> DataFrame:
    """Count snapshots and distinct wallets per UTC date, latest first.

    The start of the range is not aligned to midnight, so the earliest date is incomplete.
    """
    return (
        filter_recent(snapshots, timedelta(days=days), now)
        .groupBy(utc_date(F.col("queried_at")).alias("date"))
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("wallet").alias("unique_wallets"),
        )
        .orderBy(F.desc("date"))
    )


def token_totals(snapshots: DataFrame, now: datetime, hours: int = 1) -> DataFrame:
    """Compute totals per token over the last ``hours``, with and without deduplicating by wallet.

    ``total_balance`` and ``wallet_count`` cover every snapshot, so they overcount wallets polled
    more than once. ``latest_total`` and ``distinct_wallets`` use each wallet's latest snapshot.
    """
    sums = Parts.of(F.col("balance")).summed()
    per_wallet = (
        filter_recent(snapshots, timedelta(hours=hours), now)
        .groupBy(*hash_prefixed_keys(BY_TOKEN))
        .agg(
            sums.whole.alias("whole"),
            sums.fraction.alias("fraction"),
            F.count("*").alias("records"),
            F.max(F.struct(*RECENCY_ORDER, "symbol", "balance")).alias("newest"),
        )
    )
    return per_wallet.groupBy("token_address").agg(
        F.max("newest")["symbol"].alias("symbol"),
        Parts(F.col("whole"), F.col("fraction"))
        .summed()
        .to_amount()
        .alias("total_balance"),
        F.sum("records").alias("wallet_count"),
        F.max("newest.queried_at").alias("last_update"),
        exact_sum(F.col("newest.balance")).alias("latest_total"),
        F.count("*").alias("distinct_wallets"),
    )
