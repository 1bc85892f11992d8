"""Analyses of holdings, performance and transfers, per wallet and contract."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.distributed.checkpoints import new_checkpoint_path
from tidemark.operators import (
    activity,
    closes,
    holdings,
    performance,
    returns,
    transfers,
)
from tidemark.sources.inputs import read_input, read_inputs
from tidemark.sources.tables import Table


def filled_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily closing balances, forward-filled over missing days."""
    return closes.forward_fill_daily_closes(read_input(spark, data_dir, "balances"))


def token_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total holdings and the number of holders per token and day."""
    return holdings.token_daily_totals(read_input(spark, data_dir, "balances"))


def net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's supplied balance net of its debt in the same asset."""
    return holdings.net_positions(
        *read_inputs(spark, data_dir, "balances", "watch_tokens")
    )


def top_holders(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the largest holders of each token, with their share of all tracked holdings."""
    return holdings.top_holders(read_input(spark, data_dir, "balances"), limit)


def holder_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each token's concentration among the tracked wallets."""
    return holdings.holder_concentration(read_input(spark, data_dir, "balances"))


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile balances per token and week."""
    return holdings.balance_quantiles(read_input(spark, data_dir, "balances"))


def approx_active_wallets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store daily sketches of wallets with a balance and estimate 1-, 7- and 30-day counts."""
    sketch_table = Table(
        spark, output or new_checkpoint_path(spark, "sketches"), activity.SKETCH_SCHEMA
    )
    daily_sketches = activity.daily_wallet_sketches(
        read_input(spark, data_dir, "balances")
    )
    sketch_table.merge(daily_sketches, activity.merge_sketches)
    return activity.trailing_active_wallets(sketch_table.read())


def interest_and_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each balance's total change into interest, deposits and withdrawals."""
    return performance.interest_and_flows(read_input(spark, data_dir, "balances"))


def token_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each token's interest rate per day as the median growth across wallets."""
    return performance.token_daily_rates(read_input(spark, data_dir, "balances"))


def rolling_apy(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Compute the trailing APY per wallet, token and day."""
    return performance.rolling_apy(read_input(spark, data_dir, "balances"), days)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each balance's largest peak-to-trough decline and its recovery date."""
    return performance.max_drawdown(read_input(spark, data_dir, "balances"))


def money_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holding's annual return, accounting for cash flows and their timing."""
    return returns.money_weighted_return(read_input(spark, data_dir, "balances"))


def matched_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer transfers between tracked wallets from equal and opposite daily changes."""
    return transfers.matched_transfers(read_input(spark, data_dir, "balances"))


def linked_wallet_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group wallets that are transitively connected by matched transfers."""
    return transfers.linked_wallet_groups(read_input(spark, data_dir, "balances"))
