"""Day-over-day balance changes and threshold alerts."""

from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.distributed.newest import RECENCY_ORDER, hash_prefixed_keys, recency
from tidemark.functions.growth import (
    TENTH,
    change_percent,
    moved_beyond,
    rounded_change_percent,
)
from tidemark.functions.periods import DAY, HOUR, to_utc, to_micros, shift_timestamp
from tidemark.operators.closes import BY_TOKEN, daily_steps
from tidemark.operators.history import filter_recent

RECENT_HOURS = 2
PREVIOUS_HOURS = (26, 23)


def change_as_of(snapshots: DataFrame, now: datetime, hours: int = 24) -> DataFrame:
    """Compare each series' latest balance with its balance as of ``hours`` before ``now``.

    A single aggregation computes both sides of the as-of join. Series that start after the cutoff
    are omitted.
    """
    at_or_before_cutoff = F.col("queried_at") <= to_utc(now) - hours * HOUR
    baseline_column = f"balance_{hours}h_ago"
    return (
        snapshots.withColumn("recency", recency())
        .groupBy(*BY_TOKEN)
        .agg(
            F.max_by("balance", "recency").alias("balance_now"),
            F.max_by("balance", F.when(at_or_before_cutoff, F.col("recency"))).alias(
                baseline_column
            ),
        )
        .filter(F.col(baseline_column).isNotNull())
        .withColumn("difference", F.col("balance_now") - F.col(baseline_column))
    )


def significant_moves(
    snapshots: DataFrame,
    now: datetime,
    threshold: Fraction = TENTH,
    recent_hours: int = RECENT_HOURS,
    previous_hours: tuple[int, int] = PREVIOUS_HOURS,
) -> DataFrame:
    """Return series whose day-over-day change exceeds ``threshold``, largest increase first.

    Compares the latest snapshot in the last ``recent_hours`` with the latest snapshot whose age is
    within ``previous_hours`` (inclusive).
    """
    now = to_utc(now)
    max_age_hours, min_age_hours = previous_hours
    queried_at = F.col("queried_at")
    is_recent = queried_at >= now - recent_hours * HOUR
    is_previous = queried_at.between(
        now - max_age_hours * HOUR, now - min_age_hours * HOUR
    )
    recent = F.max(F.when(is_recent, F.struct(*RECENCY_ORDER, "symbol", "balance")))
    previous = F.max(F.when(is_previous, F.struct(*RECENCY_ORDER, "balance")))
    balance_pairs = (
        filter_recent(snapshots, max(max_age_hours, recent_hours) * HOUR, now)
        .filter(is_recent | is_previous)
        .groupBy(*hash_prefixed_keys(BY_TOKEN))
        .agg(
            recent["symbol"].alias("symbol"),
            recent["balance"].alias("current_balance"),
            previous["balance"].alias("previous_balance"),
        )
        .select(*BY_TOKEN, "symbol", "current_balance", "previous_balance")
    )
    percent = rounded_change_percent(
        F.col("current_balance"), F.col("previous_balance")
    )
    alerts = _filter_alerts(balance_pairs, threshold).withColumn(
        "change_percent", percent
    )
    return alerts.orderBy(F.desc("change_percent"))


def moves_backtest(
    snapshots: DataFrame, time_of_day: timedelta, threshold: Fraction = TENTH
) -> DataFrame:
    """Backtest ``significant_moves`` as if it had run daily at ``time_of_day`` UTC.

    A snapshot can only affect the next check or the first check at least 23 hours later. Assigning
    it directly to those checks lets the whole backtest run as a single aggregation.
    """
    max_age_hours, min_age_hours = PREVIOUS_HOURS
    candidate_checks = F.array(
        _matching_daily_check(True, time_of_day, timedelta(0), RECENT_HOURS * HOUR),
        _matching_daily_check(
            False, time_of_day, min_age_hours * HOUR, max_age_hours * HOUR
        ),
    )
    is_current = F.col("is_current")
    balance_pairs = (
        snapshots.select(
            *BY_TOKEN, *RECENCY_ORDER, "balance", F.inline(candidate_checks)
        )
        .filter(F.col("checked_at").isNotNull())
        .withColumn("recency", recency())
        .groupBy("checked_at", *BY_TOKEN)
        .agg(
            F.max_by("balance", F.when(is_current, F.col("recency"))).alias(
                "current_balance"
            ),
            F.max_by("balance", F.when(~is_current, F.col("recency"))).alias(
                "previous_balance"
            ),
        )
    )
    return _filter_alerts(balance_pairs, threshold)


def close_alerts(daily_closes: DataFrame, threshold: Fraction = TENTH) -> DataFrame:
    """Return daily closes that differ from the previous day's close by more than ``threshold``."""
    balance_pairs = (
        daily_steps(daily_closes)
        .filter(F.col("days") == 1)
        .withColumnsRenamed(
            {"balance": "current_balance", "previous": "previous_balance"}
        )
        .select(*BY_TOKEN, "day", "current_balance", "previous_balance")
    )
    return _filter_alerts(balance_pairs, threshold)


def _filter_alerts(balance_pairs: DataFrame, threshold: Fraction) -> DataFrame:
    current = F.col("current_balance")
    previous = F.col("previous_balance")
    alerts = balance_pairs.filter(
        (previous != 0) & moved_beyond(current, previous, threshold)
    )
    return alerts.withColumn("change_percent", change_percent(current, previous))


def _matching_daily_check(
    is_current: bool, time_of_day: timedelta, min_age: timedelta, max_age: timedelta
) -> Column:
    """Return the daily check, if any, at which a snapshot's age is in ``[min_age, max_age]``."""
    eligible_at = shift_timestamp(F.col("queried_at"), min_age)
    wait_micros = F.pmod(
        to_micros(time_of_day) - F.unix_micros(eligible_at), F.lit(to_micros(DAY))
    )
    checked_at = F.timestamp_micros(F.unix_micros(eligible_at) + wait_micros)
    within_max_age = wait_micros <= to_micros(max_age - min_age)
    return F.struct(
        F.lit(is_current).alias("is_current"),
        F.when(within_max_age, checked_at).alias("checked_at"),
    )
