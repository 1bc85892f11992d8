"""Snapshot ingestion from the watchlist and recorded RPC responses, or from insert batches."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.distributed.checkpoints import new_checkpoint_path
from tidemark.jobs import ingest
from tidemark.jobs.upserts import CurrentBalances, DailyCloses
from tidemark.jobs.validation import validate_watchlist, log_validation_reports
from tidemark.operators import polls, watchlist
from tidemark.sources.inputs import read_input, read_inputs, stream_input
from tidemark.sources.schemas import BUCKETED_COLUMNS, CONFIG_TABLES, WATCH_TABLES
from tidemark.sources.store import BalanceStore
from tidemark.streaming.ingest import IngestionJob


def read_watchlist(spark: SparkSession, data_dir: str) -> watchlist.Watchlist:
    """Read the watchlist from ``data_dir``."""
    return watchlist.Watchlist(*read_inputs(spark, data_dir, *WATCH_TABLES))


def validate_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each configured wallet, token and endpoint, flagging invalid and duplicate entries."""
    wallets, tokens, endpoints = read_inputs(spark, data_dir, *CONFIG_TABLES)
    log_validation_reports(wallets=wallets, tokens=tokens, endpoints=endpoints)
    return watchlist.validate_config(wallets, tokens, endpoints)


def poll_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a run's poll targets: the cross join of valid wallet and token entries."""
    return read_watchlist(spark, data_dir).entry_targets()


def decode_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode RPC responses into raw balances, decimals and symbols, flagging malformed ones."""
    return polls.decode_replies(read_input(spark, data_dir, "rpc_calls"))


def assemble_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ingestion, returning each poll's snapshot or rejection reason."""
    replies = polls.best_replies(read_input(spark, data_dir, "rpc_calls"))
    return polls.assemble_snapshots(replies, read_watchlist(spark, data_dir))


def ingest_once(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append snapshots from the recorded RPC responses to a store and return its contents."""
    store = BalanceStore(spark, output or new_checkpoint_path(spark, "store"))
    valid_watchlist = validate_watchlist(*read_inputs(spark, data_dir, *WATCH_TABLES))
    ingest.ingest_calls(
        read_input(spark, data_dir, "rpc_calls"), valid_watchlist, store
    )
    return store.read().select(*BUCKETED_COLUMNS)


def ingest_daemon(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Ingest RPC responses as a stream, logging each run, and return the store's contents."""
    valid_watchlist = validate_watchlist(*read_inputs(spark, data_dir, *WATCH_TABLES))
    job = IngestionJob(
        spark, output or new_checkpoint_path(spark, "store"), valid_watchlist
    )
    return job.run(stream_input(spark, data_dir, "rpc_calls"), every)


def append_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each insert batch to a store atomically and return the store's contents."""
    store = BalanceStore(spark, output or new_checkpoint_path(spark, "store"))
    ingest.append_batches(read_input(spark, data_dir, "snapshot_batches"), store)
    return store.read().select(
        F.col("source_id").alias("batch_id"), "ordinal", *BUCKETED_COLUMNS
    )


def upsert_latest_balances(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the insert batches into the current balances table and report each row's action."""
    table = CurrentBalances(
        spark, output or new_checkpoint_path(spark, "current-balances")
    )
    if not table.exists:
        table.build(read_input(spark, data_dir, "balances"))
    return table.apply(read_input(spark, data_dir, "snapshot_batches")).drop(
        "old_balance"
    )


def merge_daily_closes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the insert batches into the daily closes table and report each row's action."""
    table = DailyCloses(spark, output or new_checkpoint_path(spark, "daily-closes"))
    if not table.exists:
        table.build(read_input(spark, data_dir, "balances"))
    return table.apply(read_input(spark, data_dir, "snapshot_batches"))
