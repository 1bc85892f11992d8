"""Change and yield reports per wallet and symbol.

"The last n" days or weeks means a wallet's n most recent periods with data, not a calendar range.
Yield is the simple difference between two balances, so it includes deposits and withdrawals;
``tidemark.operators.performance`` separates them from interest.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.amounts import zero
from tidemark.functions.growth import apy, change_percent, daily_avg_change
from tidemark.functions.periods import DAY, WEEK, days_between, shift_timestamp
from tidemark.operators.closes import BY_SYMBOL, recent_closes
from tidemark.operators.history import filter_balances, sort_if_single_wallet

ALLOWED_DAYS = range(2, 366)
ALLOWED_WEEKS = range(2, 53)
DEFAULT_DAYS = 31
DEFAULT_REPORT_WEEKS = 2
DEFAULT_YIELD_WEEKS = 8


def validate_size(name: str, size: int, allowed: range) -> int:
    """Validate that ``size``, a number of days or weeks, is in ``allowed`` and return it."""
    if size not in allowed:
        raise ValueError(
            f"{name} must be from {allowed[0]} to {allowed[-1]}, not {size}"
        )
    return size


def weekly_report(
    snapshots: DataFrame, weeks: int = DEFAULT_REPORT_WEEKS, wallet: str | None = None
) -> DataFrame:
    """Report change, daily average and APY from the first to last close in the last ``weeks``."""
    validate_size("weeks", weeks, ALLOWED_WEEKS)
    report = _report_on_recent_closes(
        compare_weekly_closes, snapshots, WEEK, weeks, wallet
    )
    return sort_if_single_wallet(report, wallet, "symbol")


def compare_weekly_closes(kept_closes: DataFrame) -> DataFrame:
    """Build the weekly report from closes already filtered to the requested weeks.

    A symbol with a single close still gets a row, with its previous balance and metrics set to 0.
    """
    current = F.col("end_balance")
    start_balance = F.col("start_balance")
    days = days_between(F.col("from_date"), F.col("to_date"))
    return _first_and_last_closes(kept_closes).select(
        *BY_SYMBOL,
        "token_address",
        F.col("from_date").alias("week_start"),
        shift_timestamp(F.col("to_date"), WEEK).alias("week_end"),
        current.alias("current_balance"),
        F.when(days > 0, start_balance).otherwise(zero()).alias("previous_balance"),
        *change_columns(current, start_balance),
        daily_avg_change(current - start_balance, days).alias("daily_avg_change"),
        apy(current, start_balance, days).alias("apy"),
    )


def daily_report(
    snapshots: DataFrame, days: int = DEFAULT_DAYS, wallet: str | None = None
) -> DataFrame:
    """Report change, percent change and APY between consecutive closes in the last ``days``.

    Consecutive closes are treated as one day apart, even across a gap.
    """
    validate_size("days", days, ALLOWED_DAYS)
    report = _report_on_recent_closes(
        compare_daily_closes, snapshots, DAY, days, wallet
    )
    return sort_if_single_wallet(report, wallet, "symbol", F.desc("day"))


def compare_daily_closes(kept_closes: DataFrame) -> DataFrame:
    """Build the daily report from closes already filtered to the requested days."""
    series_window = Window.partitionBy(*BY_SYMBOL).orderBy("bucket")
    current = F.col("balance")
    previous = F.col("previous_balance")
    return (
        kept_closes.withColumn("previous_balance", F.lag("balance").over(series_window))
        .filter(previous.isNotNull())
        .select(
            *BY_SYMBOL,
            "token_address",
            F.col("bucket").alias("day"),
            current.alias("current_balance"),
            previous,
            *change_columns(current, previous),
            apy(current, previous, 1).alias("apy"),
        )
    )


def daily_yield(
    snapshots: DataFrame, days: int = DEFAULT_DAYS, wallet: str | None = None
) -> DataFrame:
    """Return the total change over the last ``days`` for symbols with at least two closes in it."""
    validate_size("days", days, ALLOWED_DAYS)
    yields = _report_on_recent_closes(_period_yield, snapshots, DAY, days, wallet)
    return sort_if_single_wallet(yields, wallet, "symbol")


def weekly_yield(
    snapshots: DataFrame, weeks: int = DEFAULT_YIELD_WEEKS, wallet: str | None = None
) -> DataFrame:
    """Return the weekly equivalent of ``daily_yield``; ``to_date`` is the latest week's end."""
    validate_size("weeks", weeks, ALLOWED_WEEKS)
    yields = _report_on_recent_closes(_period_yield, snapshots, WEEK, weeks, wallet)
    return sort_if_single_wallet(
        yields.withColumn("to_date", shift_timestamp(F.col("to_date"), WEEK)),
        wallet,
        "symbol",
    )


def change_columns(current: Column, previous: Column) -> list[Column]:
    """Return the ``change`` and ``change_percent`` columns shared by all reports."""
    return [
        (current - previous).alias("change"),
        change_percent(current, previous).alias("change_percent"),
    ]


def _report_on_recent_closes(
    build_report: Callable[[DataFrame], DataFrame],
    snapshots: DataFrame,
    period: timedelta,
    num_periods: int,
    wallet: str | None,
) -> DataFrame:
    filtered_snapshots = filter_balances(snapshots, wallet)
    close_subsets = recent_closes(
        filtered_snapshots, period, num_periods, ("token_address", "balance")
    )
    return reduce(DataFrame.union, map(build_report, close_subsets))


def _first_and_last_closes(kept_closes: DataFrame) -> DataFrame:
    return kept_closes.groupBy(*BY_SYMBOL).agg(
        F.max_by("token_address", "bucket").alias("token_address"),
        F.min("bucket").alias("from_date"),
        F.max("bucket").alias("to_date"),
        F.min_by("balance", "bucket").alias("start_balance"),
        F.max_by("balance", "bucket").alias("end_balance"),
    )


def _period_yield(kept_closes: DataFrame) -> DataFrame:
    return (
        _first_and_last_closes(kept_closes)
        .filter(F.col("from_date") < F.col("to_date"))
        .select("*", *change_columns(F.col("end_balance"), F.col("start_balance")))
    )
