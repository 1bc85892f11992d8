"""Performance metrics for holdings, computed from daily closes per wallet and contract."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.distributed.quantiles import exact_quantiles
from tidemark.functions.amounts import WIDE_AMOUNT, zero
from tidemark.functions.growth import apy, apy_of_daily_ratio, is_interest
from tidemark.functions.periods import DAY, days_between, to_micros
from tidemark.operators.closes import (
    BY_TOKEN,
    daily_steps,
    daily_series_window,
    token_closes,
)

MEDIAN = {"median_ratio": Fraction(1, 2)}


def classify_steps(snapshots: DataFrame) -> DataFrame:
    """Return changes between daily closes, flagging non-interest changes with ``is_flow``."""
    is_interest_step = is_interest(F.col("change"), F.col("previous"), F.col("days"))
    return daily_steps(token_closes(snapshots)).withColumn("is_flow", ~is_interest_step)


def interest_and_flows(snapshots: DataFrame) -> DataFrame:
    """Split each series' total change into interest, deposits and withdrawals.

    An increase of at most 0.5% per day is interest; a larger one counts entirely as a deposit.
    """
    change = F.col("change")
    is_flow = F.col("is_flow")

    def sum_if(condition: Column, amount: Column) -> Column:
        return F.try_sum(F.when(condition, amount).otherwise(zero(WIDE_AMOUNT)))

    return (
        classify_steps(snapshots)
        .groupBy(*BY_TOKEN)
        .agg(
            F.min_by("previous", "day").alias("start_balance"),
            F.max_by("balance", "day").alias("end_balance"),
            sum_if(~is_flow, change).alias("interest"),
            sum_if(is_flow & (change > 0), change).alias("deposits"),
            sum_if(change < 0, F.col("previous") - F.col("balance")).alias(
                "withdrawals"
            ),
            F.count_if(is_flow & (change != 0)).alias("flow_steps"),
        )
    )


def token_daily_rates(snapshots: DataFrame) -> DataFrame:
    """Estimate each token's daily rate from median wallet growth, which is robust to flows."""
    balance = F.col("balance")
    previous = F.col("previous")
    ratios = (
        daily_steps(token_closes(snapshots))
        .filter((F.col("days") == 1) & (balance > 0) & (previous > 0))
        .withColumn("ratio", balance.cast("double") / previous.cast("double"))
    )
    return (
        exact_quantiles(
            ratios, ["token_address", "day"], "ratio", MEDIAN, spread_by="wallet"
        )
        .withColumnRenamed("count", "wallets")
        .withColumn("apy", apy_of_daily_ratio(F.col("median_ratio")))
    )


def rolling_apy(snapshots: DataFrame, days: int = 7) -> DataFrame:
    """Compute each close's APY relative to the latest close at least ``days`` earlier.

    The return is annualised over the actual number of elapsed days.
    """
    if days < 1:
        raise ValueError(f"days must be at least 1, not {days}")
    baseline_window = (
        Window.partitionBy(*BY_TOKEN)
        .orderBy("instant")
        .rangeBetween(Window.unboundedPreceding, -days * to_micros(DAY))
    )
    balance = F.col("balance")
    base = F.col("base_balance")
    elapsed = F.col("elapsed_days")
    return (
        token_closes(snapshots)
        .withColumn("instant", F.unix_micros("day"))
        .select(
            *BY_TOKEN,
            "day",
            balance,
            F.last(balance).over(baseline_window).alias("base_balance"),
            days_between(F.last("day").over(baseline_window), F.col("day")).alias(
                "elapsed_days"
            ),
        )
        .filter(base.isNotNull())
        .withColumn("apy", apy(balance, base, elapsed))
    )


def max_drawdown(snapshots: DataFrame) -> DataFrame:
    """Return each series' maximum drawdown and its recovery day.

    Ties resolve to the earliest drawdown. Series with no drawdown are omitted.
    """
    balance = F.col("balance")
    peak = F.col("peak_balance")
    day = F.col("day")
    peak_window = daily_series_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # A descending running frame takes linear time; an unbounded following one is rescanned per row.
    recovery_window = (
        Window.partitionBy(*BY_TOKEN)
        .orderBy(day.desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    tiebreaker = -F.unix_micros(day)
    drawdown_details = F.struct(
        "peak_day", peak, day, balance, "drawdown", "recovered_day"
    )
    return (
        token_closes(snapshots)
        .withColumn("peak", F.max(F.struct(balance, tiebreaker, day)).over(peak_window))
        .withColumns(
            {"peak_balance": F.col("peak.balance"), "peak_day": F.col("peak.day")}
        )
        .withColumn(
            "recovered_day", F.min(F.when(balance == peak, day)).over(recovery_window)
        )
        .filter(balance < peak)
        .withColumn("drawdown", peak - balance)
        .groupBy(*BY_TOKEN)
        .agg(
            F.max_by(drawdown_details, F.struct("drawdown", tiebreaker)).alias(
                "deepest"
            )
        )
        .select(*BY_TOKEN, "deepest.*")
        .withColumnsRenamed({"day": "trough_day", "balance": "trough_balance"})
    )
