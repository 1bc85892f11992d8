"""Streaming jobs that read from a data directory.

Each job processes all available input and exits, or runs until stopped if ``every`` is set.
Restarting a job with the same ``output`` processes only the files added since its last run.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tidemark.distributed.checkpoints import new_checkpoint_path
from tidemark.functions.periods import HOUR
from tidemark.jobs.validation import validate_watchlist
from tidemark.plans.defaults import SCHEDULE
from tidemark.schedule import Schedule
from tidemark.sources.inputs import read_input, read_inputs, stream_input
from tidemark.sources.schemas import WATCH_TABLES
from tidemark.streaming.closes import WindowedCloses, SettledCloses, WatermarkedCloses
from tidemark.streaming.current import Dashboard, LatestBalances, TokenHoldings
from tidemark.streaming.following import StoreDashboardPipeline
from tidemark.streaming.monitoring import EndpointErrors, FeedSessions
from tidemark.streaming.reports import MoveAlerts, WeeklyReport


def stream_latest_balances(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain the latest balance per wallet and symbol as snapshots arrive."""
    job = LatestBalances(spark, output or new_checkpoint_path(spark, "latest-balances"))
    return job.run(stream_input(spark, data_dir, "balances"), every)


def stream_dashboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Update the dashboard counts as snapshots arrive."""
    job = Dashboard(spark, output or new_checkpoint_path(spark, "dashboard"))
    return job.run(stream_input(spark, data_dir, "balances"), every)


def follow_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the history, then each recorded run, logging dashboard metrics after each stage."""
    watchlist = validate_watchlist(*read_inputs(spark, data_dir, *WATCH_TABLES))
    job = StoreDashboardPipeline(
        spark, output or new_checkpoint_path(spark, "followed-store")
    )
    return job.run(
        *read_inputs(spark, data_dir, "balances", "rpc_calls"), watchlist
    ).sort("stage")


def stream_token_holdings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain the total balance per token, using each wallet's latest snapshot."""
    job = TokenHoldings(spark, output or new_checkpoint_path(spark, "token-holdings"))
    return job.run(stream_input(spark, data_dir, "balances"), every)


def stream_closes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain daily and weekly closes, allowing late snapshots to update past periods."""
    job = WindowedCloses(spark, output or new_checkpoint_path(spark, "closes"))
    return job.run(stream_input(spark, data_dir, "balances"), every)


def stream_watermarked_closes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
    hours: int = 48,
) -> DataFrame:
    """Maintain daily and weekly closes in tumbling windows with a watermark delay of ``hours``."""
    job = WatermarkedCloses(
        spark, output or new_checkpoint_path(spark, "window-closes"), hours * HOUR
    )
    return job.run(stream_input(spark, data_dir, "balances"), every)


def stream_final_closes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
    hours: int = 48,
) -> DataFrame:
    """Maintain daily closes from insert batches, finalized ``hours`` hours after each day ends."""
    job = SettledCloses(
        spark, output or new_checkpoint_path(spark, "settled-closes"), hours * HOUR
    )
    return job.run(stream_input(spark, data_dir, "snapshot_batches"), every)


def stream_weekly_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Seed the weekly report from the balance history and update it as insert batches arrive."""
    job = WeeklyReport(spark, output or new_checkpoint_path(spark, "weekly-report"))
    job.seed(read_input(spark, data_dir, "balances"))
    return job.run(stream_input(spark, data_dir, "snapshot_batches"), every)


def stream_move_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Alert on daily balance changes over 10%, retracting alerts invalidated by later snapshots."""
    job = MoveAlerts(spark, output or new_checkpoint_path(spark, "move-alerts"))
    return job.run(stream_input(spark, data_dir, "balances"), every)


def stream_feed_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
    schedule: Schedule = SCHEDULE,
) -> DataFrame:
    """Group each wallet's snapshots into sessions of uninterrupted polling."""
    job = FeedSessions(
        spark, output or new_checkpoint_path(spark, "feed-sessions"), schedule.interval
    )
    return job.run(stream_input(spark, data_dir, "balances"), every)


def stream_endpoint_errors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Track each RPC endpoint's error rate and maximum latency over five-minute sliding windows."""
    job = EndpointErrors(spark, output or new_checkpoint_path(spark, "endpoint-errors"))
    return job.run(stream_input(spark, data_dir, "rpc_calls"), every)
