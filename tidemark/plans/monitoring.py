"""Monitoring of service health, polling runs, RPC endpoints and the balance feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.distributed.checkpoints import new_checkpoint_path
from tidemark.jobs.runs import RunLog, RunState
from tidemark.operators import endpoints, feed, health, polls, watchlist
from tidemark.plans.defaults import HISTORY_START, NOW, SCHEDULE
from tidemark.plans.ingestion import read_watchlist
from tidemark.schedule import Schedule
from tidemark.sources.inputs import read_input, read_inputs


def dashboard_summary(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    schedule: Schedule = SCHEDULE,
) -> DataFrame:
    """Return the wallet and token counts, the last run and the feed status."""
    snapshots, runs = read_inputs(spark, data_dir, "balances", "poll_runs")
    return health.dashboard_summary(snapshots, runs, now, schedule)


def health_check(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    schedule: Schedule = SCHEDULE,
) -> DataFrame:
    """Aggregate RPC endpoint and scheduled run health into an overall status."""
    calls, rpc_endpoints, runs = read_inputs(
        spark, data_dir, "rpc_calls", "rpc_endpoints", "poll_runs"
    )
    return health.health_check(calls, rpc_endpoints, runs, now, schedule)


def last_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last run's end time and whether it succeeded."""
    return health.last_run(*read_inputs(spark, data_dir, "balances", "poll_runs"))


def record_run_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create, backfill and update the run state, returning the backfilled and current states."""
    state = RunState(spark, output or new_checkpoint_path(spark, "run-state"))
    state.create()
    state.backfill(read_input(spark, data_dir, "balances"))
    backfilled = state.read().select(F.lit("backfilled").alias("stage"), "*")
    state.record(read_input(spark, data_dir, "poll_runs"))
    return backfilled.unionByName(state.read().withColumn("stage", F.lit("current")))


def run_log(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Record whether each run attempted every target, and how many wallet-token pairs failed."""
    runs = RunLog(spark, output or new_checkpoint_path(spark, "runs"))
    successes = polls.poll_successes(read_input(spark, data_dir, "rpc_calls"))
    runs.record(successes, read_watchlist(spark, data_dir))
    return runs.read()


def poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's outcome with its attempt, retry and endpoint counts."""
    return polls.poll_outcomes(read_input(spark, data_dir, "rpc_calls"))


def feed_freshness(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    schedule: Schedule = SCHEDULE,
) -> DataFrame:
    """Return each watched wallet-token pair, flagged if its last poll failed or is stale."""
    successes = polls.poll_successes(read_input(spark, data_dir, "rpc_calls"))
    return feed.feed_freshness(
        successes, read_watchlist(spark, data_dir), now, schedule
    )


def missed_polls(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    schedule: Schedule = SCHEDULE,
    start: datetime = HISTORY_START,
) -> DataFrame:
    """Find the scheduled slots in which a watched wallet-token pair has no snapshot."""
    snapshots = read_input(spark, data_dir, "balances")
    return feed.missed_polls(
        snapshots, read_watchlist(spark, data_dir), schedule, start, now
    )


def slot_coverage(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    schedule: Schedule = SCHEDULE,
    start: datetime = HISTORY_START,
) -> DataFrame:
    """Reconcile logged runs with stored snapshots for each scheduled slot."""
    snapshots, runs = read_inputs(spark, data_dir, "balances", "poll_runs")
    return feed.slot_coverage(snapshots, runs, schedule, start, now)


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the watchlist with the store, flagging never-stored and unwatched pairs."""
    snapshots = read_input(spark, data_dir, "balances")
    return watchlist.watchlist_coverage(snapshots, read_watchlist(spark, data_dir))


def endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each endpoint's last call outcome, error rate and last error."""
    return endpoints.endpoint_health(
        *read_inputs(spark, data_dir, "rpc_calls", "rpc_endpoints")
    )


def endpoint_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive call failures per endpoint, with recovery time and affected wallet count."""
    return endpoints.endpoint_outages(read_input(spark, data_dir, "rpc_calls"))


def approx_call_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate latency percentiles per endpoint and method."""
    return endpoints.call_latency(read_input(spark, data_dir, "rpc_calls"))
