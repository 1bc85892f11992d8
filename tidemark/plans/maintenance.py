"""Retention, repair, indexing, export and legacy schema migration."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.distributed.checkpoints import new_checkpoint_path
from tidemark.jobs import indexing, migration, repairs, retention
from tidemark.operators import legacy
from tidemark.plans.defaults import NOW
from tidemark.sources.indexed import IndexedStore
from tidemark.sources.inputs import read_input, read_inputs
from tidemark.sources.json_lines import export_json, read_json_lines
from tidemark.sources.schemas import BALANCE_COLUMNS, BUCKETED_COLUMNS, PUBLIC_COLUMNS
from tidemark.sources.store import BalanceStore


def purge_expired(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    days: int = retention.RETENTION_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Write a store that excludes snapshots older than the retention period."""
    store = BalanceStore(spark, output or new_checkpoint_path(spark, "purged-store"))
    retention.purge_expired(read_input(spark, data_dir, "balances"), store, now, days)
    return store.read().select(*BALANCE_COLUMNS)


def downsample_history(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    days: int = retention.RETENTION_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Write a store with snapshots older than the retention period downsampled to daily closes."""
    store = BalanceStore(spark, output or new_checkpoint_path(spark, "thinned-store"))
    retention.downsample_history(
        read_input(spark, data_dir, "balances"), store, now, days
    )
    return store.read().select(*BALANCE_COLUMNS)


def repair_decimals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a store with incorrect decimals repaired and report each snapshot's outcome."""
    store = BalanceStore(spark, output or new_checkpoint_path(spark, "repaired-store"))
    repairs.write_repaired(read_input(spark, data_dir, "balances"), store)
    return repairs.with_outcomes(store)


def index_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a store indexed by wallet and token, and measure the data read by four lookups."""
    store = IndexedStore(spark, output or new_checkpoint_path(spark, "indexed-store"))
    store.append(read_input(spark, data_dir, "balances"), load="history")
    return indexing.probe_reads(store)


def export_balances_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the history as JSON Lines in the public format, and read the export back."""
    output = output or new_checkpoint_path(spark, "balances-json")
    schema = export_json(
        read_input(spark, data_dir, "balances").select(*PUBLIC_COLUMNS), output
    )
    return read_json_lines(spark, output, schema)


def migrate_legacy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate the legacy table to a store with the current schema."""
    store = BalanceStore(spark, output or new_checkpoint_path(spark, "upgraded-store"))
    migration.upgrade(read_input(spark, data_dir, "legacy_balances"), store)
    return store.read().select(*BUCKETED_COLUMNS)


def rollback_migration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the history in the legacy schema, with balances as strings."""
    output = output or new_checkpoint_path(spark, "first-layout")
    return migration.roll_back(read_input(spark, data_dir, "balances"), output).read()


def merge_legacy_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the legacy and current histories into one store, dropping duplicate legacy rows."""
    store = BalanceStore(spark, output or new_checkpoint_path(spark, "merged-store"))
    migration.merge_histories(
        *read_inputs(spark, data_dir, "balances", "legacy_balances"), store
    )
    return store.read().select("source", "source_id", *PUBLIC_COLUMNS).drop("id")


def wallet_case_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which legacy wallet histories merge when addresses are lowercased."""
    return legacy.wallet_case_merges(read_input(spark, data_dir, "legacy_balances"))


def audit_legacy_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each legacy balance from its raw amount and compare it with the stored string."""
    return legacy.audit_amounts(read_input(spark, data_dir, "legacy_balances"))
