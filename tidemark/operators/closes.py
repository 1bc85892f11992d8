"""Latest and closing balances: the latest snapshot of a series, overall or per day or week.

A series is keyed by wallet and either symbol or token address. User-facing reports group by symbol,
which merges contracts that share one; analyses group by address. Nearly every job first reduces
snapshots to closes. That leaves at most one row per series and day regardless of polling frequency,
so downstream windows stay small even for the busiest wallet. Large histories are repartitioned by
wallet, and those windows reuse the partitioning. Skewed wallets are repartitioned by series.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.distributed.dealing import (
    BY_WALLET,
    large_wallet_condition,
    latest_by_wallet,
    latest_repartitioned,
    estimate_partition_count,
)
from tidemark.functions.periods import (
    DAY,
    WEEK,
    days_between,
    period_start,
    shift_timestamp,
    week_bucket,
)
from tidemark.operators.history import filter_balances, sort_if_single_wallet

BY_SYMBOL = ("wallet", "symbol")
BY_TOKEN = ("wallet", "token_address")


def latest_balances(snapshots: DataFrame, wallet: str | None = None) -> DataFrame:
    """Return the latest balance per wallet and symbol, including stale and zero balances."""
    columns = ("token_address", "balance", "queried_at")
    latest = latest_by_wallet(filter_balances(snapshots, wallet), BY_SYMBOL, columns)
    return sort_if_single_wallet(latest, wallet, "symbol")


def latest_by_token(snapshots: DataFrame, wallet: str | None = None) -> DataFrame:
    """Return the latest balance and symbol per wallet and token address."""
    columns = ("symbol", "balance", "queried_at")
    latest = latest_by_wallet(filter_balances(snapshots, wallet), BY_TOKEN, columns)
    return sort_if_single_wallet(latest, wallet, "token_address")


def closes(
    snapshots: DataFrame,
    period: timedelta,
    series_keys: Sequence[str],
    columns: Sequence[str] = ("balance",),
    whole_wallets: bool = False,
) -> DataFrame:
    """Return ``columns`` from the latest snapshot per series and period.

    ``bucket`` is the period start. Set ``whole_wallets`` if the next step needs all of a wallet's
    closes in one partition.
    """
    bucketed = _bucketed(snapshots, period)
    keys = (*series_keys, "bucket")
    num_partitions = estimate_partition_count(snapshots)
    partition_keys = (
        BY_WALLET
        if whole_wallets
        or large_wallet_condition(bucketed, keys, num_partitions) is None
        else series_keys
    )
    return latest_repartitioned(bucketed, keys, columns, partition_keys, num_partitions)


def recent_closes(
    snapshots: DataFrame, period: timedelta, num_periods: int, columns: Sequence[str]
) -> list[DataFrame]:
    """Return closes by symbol for each wallet's latest ``num_periods`` periods with data.

    The returned DataFrames cover disjoint sets of wallets and are partitioned differently, so
    process each before the union to avoid another shuffle. For large wallets, only the distinct
    periods are ranked rather than every close.
    """
    bucketed = _bucketed(snapshots, period)
    keys = (*BY_SYMBOL, "bucket")
    num_partitions = estimate_partition_count(snapshots)
    if (is_large := large_wallet_condition(bucketed, keys, num_partitions)) is None:
        return [
            recent_buckets(
                latest_repartitioned(
                    bucketed, keys, columns, BY_WALLET, num_partitions
                ),
                num_periods,
            )
        ]
    large_wallet_rows = bucketed.filter(is_large)
    small_wallet_closes = latest_by_wallet(bucketed.filter(~is_large), keys, columns)
    large_wallet_closes = latest_repartitioned(
        large_wallet_rows,
        keys,
        columns,
        BY_SYMBOL,
        estimate_partition_count(large_wallet_rows),
    )
    return [
        recent_buckets(small_wallet_closes, num_periods),
        _drop_old_buckets(large_wallet_closes, large_wallet_rows, num_periods),
    ]


def daily_balances(snapshots: DataFrame, wallet: str | None = None) -> DataFrame:
    """Return the closing balance per wallet and symbol for each UTC day with snapshots."""
    return _closing_balances(snapshots, wallet, DAY, "day")


def weekly_balances(snapshots: DataFrame, wallet: str | None = None) -> DataFrame:
    """Return the closing balance per wallet and symbol for each week with snapshots.

    Weeks start on Monday.
    """
    return _closing_balances(snapshots, wallet, WEEK, "week")


def bucket_age(bucket: Column | str = "bucket") -> Column:
    """Dense-rank each wallet's buckets across all symbols, starting at 1 for the latest."""
    return F.dense_rank().over(Window.partitionBy("wallet").orderBy(F.desc(bucket)))


def recent_buckets(period_closes: DataFrame, num_buckets: int) -> DataFrame:
    """Keep the closes in each wallet's latest ``num_buckets`` buckets with data, however old."""
    return (
        period_closes.withColumn("age", bucket_age())
        .filter(F.col("age") <= num_buckets)
        .drop("age")
    )


def daily_and_weekly_closes(snapshots: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return daily closes by symbol with their ``week``; ``close_week`` flags the weekly closes.

    A weekly close is the week's last daily close, so one pass over the history serves both grains.
    """
    daily = closes(snapshots, DAY, BY_SYMBOL, columns, whole_wallets=True)
    daily = daily.withColumnRenamed("bucket", "day")
    # Partition by wallet only, so downstream windows can reuse the partitioning.
    wallet_window = Window.partitionBy("wallet").orderBy("symbol", "day")
    next_is_same_symbol = (
        F.lead("symbol").over(wallet_window).eqNullSafe(F.col("symbol"))
    )
    next_week = F.when(next_is_same_symbol, F.lead("week").over(wallet_window))
    with_week = daily.withColumn("week", week_bucket(F.col("day")))
    return with_week.withColumn("close_week", ~next_week.eqNullSafe(F.col("week")))


def token_closes(snapshots: DataFrame) -> DataFrame:
    """Return the closing ``balance`` per wallet, token address and ``day`` with snapshots."""
    return closes(snapshots, DAY, BY_TOKEN).withColumnRenamed("bucket", "day")


def daily_series_window() -> WindowSpec:
    """Return a window over ``token_closes``, partitioned by series and ordered by day."""
    return Window.partitionBy(*BY_TOKEN).orderBy("day")


def daily_steps(daily_closes: DataFrame) -> DataFrame:
    """Add the ``previous`` close, elapsed ``days`` and ``change``; drop each series' first row."""
    return (
        daily_closes.withColumns(
            {
                "previous": F.lag("balance").over(daily_series_window()),
                "days": days_between(
                    F.lag("day").over(daily_series_window()), F.col("day")
                ),
            }
        )
        .filter(F.col("previous").isNotNull())
        .withColumn("change", F.col("balance") - F.col("previous"))
    )


def forward_fill_daily_closes(snapshots: DataFrame) -> DataFrame:
    """Return a balance for every day from a series' first close to its last.

    Missing days are forward-filled from the previous close; ``age_days`` is the age of that close.
    """
    days_to_next_close = days_between(
        F.col("day"), F.lead("day").over(daily_series_window())
    )
    return (
        token_closes(snapshots)
        .withColumn("days_in_force", F.coalesce(days_to_next_close, F.lit(1)))
        .withColumn(
            "age_days", F.explode(F.sequence(F.lit(0), F.col("days_in_force") - 1))
        )
        .withColumn("day", shift_timestamp(F.col("day"), DAY, F.col("age_days")))
        .select(*BY_TOKEN, "day", "balance", "age_days")
    )


def _bucketed(snapshots: DataFrame, period: timedelta) -> DataFrame:
    return snapshots.withColumn("bucket", period_start(F.col("queried_at"), period))


def _drop_old_buckets(
    period_closes: DataFrame, bucketed: DataFrame, num_buckets: int
) -> DataFrame:
    """Filter a few wallets' closes like ``recent_buckets``, without shuffling the closes."""
    cutoffs = (
        bucketed.select("wallet", "bucket")
        .filter(F.col("bucket").isNotNull())
        .distinct()
        .withColumn("age", bucket_age())
        .filter(F.col("age") == num_buckets)
        .select(F.col("wallet").alias("owner"), F.col("bucket").alias("oldest"))
    )
    is_same_wallet = F.col("wallet").eqNullSafe(F.col("owner"))
    is_before_cutoff = F.col("bucket").isNull() | (F.col("bucket") < F.col("oldest"))
    return period_closes.join(
        F.broadcast(cutoffs), is_same_wallet & is_before_cutoff, "left_anti"
    )


def _closing_balances(
    snapshots: DataFrame, wallet: str | None, period: timedelta, period_column: str
) -> DataFrame:
    columns = ("token_address", "decimals", "balance", "queried_at")
    period_closes = closes(
        filter_balances(snapshots, wallet), period, BY_SYMBOL, columns
    ).select(
        F.col("bucket").alias(period_column),
        "wallet",
        "token_address",
        "symbol",
        *columns[1:],
    )
    return sort_if_single_wallet(period_closes, wallet, F.desc(period_column), "symbol")
