"""Listings, aggregates, balance changes and data quality checks over the snapshot history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.distributed.checkpoints import new_checkpoint_path
from tidemark.functions.periods import DAY, EPOCH
from tidemark.operators import history, intervals, moves, quality, summaries
from tidemark.plans.defaults import NOW, PERIOD_END, PERIOD_START
from tidemark.sources.inputs import read_input
from tidemark.sources.schemas import BUCKETED_COLUMNS
from tidemark.sources.store import register_temp_view
from tidemark.sources.tables import Table
from tidemark.sql import STATEMENTS, run_statement


def scan_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the token_balances view and return all snapshots with day and week buckets."""
    return register_temp_view(read_input(spark, data_dir, "balances")).select(
        *BUCKETED_COLUMNS
    )


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    since: datetime = PERIOD_START,
    until: datetime = PERIOD_END,
) -> DataFrame:
    """Compute each holding's growth over a period in SQL, reusing the report formulas."""
    snapshots = read_input(spark, data_dir, "balances")
    params = {"since": since, "until": until}
    return run_statement(snapshots, STATEMENTS["period_growth"], params)


def balance_history(
    spark: SparkSession,
    data_dir: str,
    wallet: str | None = None,
    symbol: str | None = None,
    limit: int = 100,
) -> DataFrame:
    """Return the latest snapshots, optionally filtered by wallet or symbol."""
    latest = history.balance_history(
        read_input(spark, data_dir, "balances"), wallet, symbol, limit
    )
    return latest.withColumn("ordinal", F.col("ordinal").cast("int"))


def recent_balances(
    spark: SparkSession, data_dir: str, now: datetime = NOW, hours: int = 1
) -> DataFrame:
    """Return all snapshots from the last ``hours`` hours, newest first."""
    return history.recent_balances(read_input(spark, data_dir, "balances"), now, hours)


def list_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct wallets with stored snapshots, in ascending order."""
    return summaries.list_wallets(read_input(spark, data_dir, "balances"))


def wallet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot count and the first and last poll times per wallet."""
    return summaries.wallet_activity(read_input(spark, data_dir, "balances"))


def daily_volume(
    spark: SparkSession, data_dir: str, now: datetime = NOW, days: int = 30
) -> DataFrame:
    """Count snapshots and distinct wallets per date over the last ``days`` days."""
    return summaries.daily_volume(read_input(spark, data_dir, "balances"), now, days)


def token_totals(
    spark: SparkSession, data_dir: str, now: datetime = NOW, hours: int = 1
) -> DataFrame:
    """Sum recent balances per token, both over all snapshots and over each wallet's latest."""
    return summaries.token_totals(read_input(spark, data_dir, "balances"), now, hours)


def change_24h(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Compare each current balance with the balance as of 24 hours ago."""
    return moves.change_as_of(read_input(spark, data_dir, "balances"), now, hours=24)


def significant_moves(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return balances that changed by more than 10% over roughly the last 24 hours."""
    return moves.significant_moves(read_input(spark, data_dir, "balances"), now)


def moves_backtest(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Backtest the significant-move alert on each day of history, at the time of day of ``now``."""
    return moves.moves_backtest(
        read_input(spark, data_dir, "balances"), (now - EPOCH) % DAY
    )


def balance_intervals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the history as an SCD Type 2 table, with a validity interval for each balance."""
    output = output or new_checkpoint_path(spark, "intervals")
    table = Table(spark, output, intervals.INTERVAL_SCHEMA)
    table.replace(intervals.balance_intervals(read_input(spark, data_dir, "balances")))
    return table.read()


def time_weighted_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holding's time-weighted average balance per month."""
    return intervals.time_weighted_balances(read_input(spark, data_dir, "balances"))


def duplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate observations and flag those with conflicting balances."""
    return quality.duplicate_observations(read_input(spark, data_dir, "balances"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving snapshots per date, to help choose a watermark."""
    return quality.late_arrivals(read_input(spark, data_dir, "balances"))


def token_metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbol and decimals combinations observed for each token contract."""
    return quality.token_metadata_history(read_input(spark, data_dir, "balances"))
