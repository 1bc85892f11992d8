"""CLI command handlers. Each handler's docstring is used as its help text."""

import inspect
import os
from argparse import Namespace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs import compaction, database_export, migration, repairs, retention
from tidemark.jobs.database_import import import_new_rows
from tidemark.jobs.ingest import rejected_batches_table
from tidemark.jobs.publishing import ReportSet
from tidemark.jobs.tracking import Tracker
from tidemark.jobs.validation import validate_lists
from tidemark.operators.history import filter_time_range, wallet_history
from tidemark.plans import ingestion
from tidemark.plans.catalogue import QUERIES
from tidemark.schedule import Schedule
from tidemark.sources.config import read_config
from tidemark.sources.database import DatabaseTable
from tidemark.sources.indexed import IndexedStore
from tidemark.sources.inputs import read_inputs, read_path, table_path
from tidemark.sources.json_lines import export_json, to_export_format
from tidemark.sources.nodes import json_rpc_transport
from tidemark.sources.schemas import CONFIG_TABLES
from tidemark.sources.store import BalanceStore
from tidemark.sources.versions import VersionLog
from tidemark.sql import STATEMENTS, run_statement
from tidemark.streaming.polling import PollingService

QUERY_OPTIONS = (
    "wallet symbol days weeks hours limit start since until output every".split()
)


def query(spark: SparkSession, arguments: Namespace) -> None:
    """Run a predefined query."""
    plan = QUERIES[arguments.name]
    plan_params = inspect.signature(plan).parameters
    cli_options = {name: getattr(arguments, name) for name in QUERY_OPTIONS}
    options = {name: value for name, value in cli_options.items() if value is not None}
    if unsupported := sorted(options.keys() - plan_params.keys()):
        raise ValueError(f"{arguments.name} does not take --{unsupported[0]}")
    if "now" in plan_params:
        options["now"] = _now(arguments)
    if "start" in plan_params and arguments.start is None:
        raise ValueError(f"{arguments.name} needs the --start of the audit")
    if "schedule" in plan_params:
        if arguments.interval is None:
            raise ValueError(
                f"{arguments.name} needs the --interval of the polling runs"
            )
        options["schedule"] = Schedule(arguments.interval, arguments.zone)
    _output_result(plan(spark, arguments.data, **options), arguments)


def sql(spark: SparkSession, arguments: Namespace) -> None:
    """Run a Spark SQL statement against a store, exposed as token_balances."""
    statement = STATEMENTS.get(arguments.statement, arguments.statement)
    snapshots = read_path(spark, arguments.store, "balances")
    _output_result(
        run_statement(snapshots, statement, dict(arguments.parameters)), arguments
    )


def history(spark: SparkSession, arguments: Namespace) -> None:
    """List one wallet's snapshots, newest first. An indexed store skips most unrelated data."""
    snapshots = read_path(spark, arguments.store, "balances")
    bounds = arguments.since, arguments.until
    _output_result(
        wallet_history(snapshots, arguments.wallet, arguments.token, *bounds), arguments
    )


def publish(spark: SparkSession, arguments: Namespace) -> None:
    """Publish the daily closes of a store and all wallet reports, as one consistent set."""
    report_set = ReportSet(spark, arguments.output)
    report_set.publish(read_path(spark, arguments.store, "balances"), arguments.buckets)
    print(f"published {report_set.path}/{report_set.versions.folders[0]}")


def import_config(spark: SparkSession, arguments: Namespace) -> None:
    """Create the wallet, token and node tables in a data directory from a TOML file."""
    for name, config_df in read_config(spark, arguments.file).items():
        config_df.write.parquet(table_path(arguments.data, name))


def validate_config(spark: SparkSession, arguments: Namespace) -> int:
    """Validate the wallets, tokens and nodes. Exit with status 1 if any are invalid."""
    wallets, tokens, endpoints = read_inputs(spark, arguments.data, *CONFIG_TABLES)
    reports = validate_lists(wallets=wallets, tokens=tokens, endpoints=endpoints)
    print(*reports, sep="\n")
    return 0 if all(report.is_clean for report in reports) else 1


def run(spark: SparkSession, arguments: Namespace) -> None:
    """Poll the nodes and store the snapshots, once or on a schedule."""
    tracker = Tracker(spark, arguments.data, json_rpc_transport, arguments.connections)
    if arguments.interval is None:
        tracker.run(datetime.now(UTC))
    else:
        schedule = Schedule(arguments.interval, arguments.zone)
        PollingService(tracker, schedule, run_at_start=not arguments.wait).run()


def ingest(spark: SparkSession, arguments: Namespace) -> None:
    """Ingest recorded contract responses into a store as snapshots."""
    if arguments.stream or arguments.every:
        ingestion.ingest_daemon(spark, arguments.data, arguments.store, arguments.every)
    else:
        ingestion.ingest_once(spark, arguments.data, arguments.store)


def import_database(spark: SparkSession, arguments: Namespace) -> None:
    """Incrementally import a database's balance table into a store."""
    import_new_rows(_database_table(arguments), BalanceStore(spark, arguments.store))


def export_database(spark: SparkSession, arguments: Namespace) -> None:
    """Idempotently write a store's snapshots, or insert batches, to a database's balance table."""
    target = _database_table(arguments, arguments.balance_as_text)
    if arguments.batches:
        batches = read_path(spark, arguments.batches, "snapshot_batches")
        rejects_table = rejected_batches_table(spark, arguments.store)
        num_added = database_export.write_batches(batches, target, rejects_table)
    else:
        snapshots = read_path(spark, arguments.store, "balances")
        num_added = database_export.write_history(
            _filter_to_period(snapshots, arguments), target
        )
    print(f"added {num_added} rows")


def index(spark: SparkSession, arguments: Namespace) -> None:
    """Append a store's snapshots to a copy optimized for lookups by wallet and token."""
    snapshots = _filter_to_period(
        read_path(spark, arguments.store, "balances"), arguments
    )
    IndexedStore(spark, arguments.output).append(snapshots, arguments.load)


def migrate_up(spark: SparkSession, arguments: Namespace) -> None:
    """Migrate a legacy table to a new store."""
    legacy_df = read_path(spark, arguments.legacy, "legacy_balances")
    migration.upgrade(legacy_df, BalanceStore(spark, arguments.store))


def migrate_down(spark: SparkSession, arguments: Namespace) -> None:
    """Write a store's snapshots as a table in the legacy layout."""
    migration.roll_back(_existing_store(spark, arguments).read(), arguments.legacy)


def migrate_merge(spark: SparkSession, arguments: Namespace) -> None:
    """Backfill a store with snapshots that exist only in a legacy table."""
    legacy_df = read_path(spark, arguments.legacy, "legacy_balances")
    migration.add_legacy_history(legacy_df, _existing_store(spark, arguments))


def migrate_status(spark: SparkSession, arguments: Namespace) -> None:
    """Show the layout version of a store."""
    version = migration.layout_version(spark, arguments.store)
    print("no store" if version is None else f"layout version {version}")


def purge(spark: SparkSession, arguments: Namespace) -> None:
    """Remove a store's snapshots that are older than the retention period."""
    store = _existing_store(spark, arguments)
    print(
        f"removed {retention.purge_in_place(store, _now(arguments), arguments.days)} rows"
    )


def downsample(spark: SparkSession, arguments: Namespace) -> None:
    """Downsample snapshots older than the retention period to daily closes."""
    store = _existing_store(spark, arguments)
    print(
        f"removed {retention.downsample_in_place(store, _now(arguments), arguments.days)} rows"
    )


def repair_decimals(spark: SparkSession, arguments: Namespace) -> None:
    """Repair a store's snapshots that were scaled with incorrect decimals."""
    report = repairs.repair_in_place(_existing_store(spark, arguments))
    print(
        f"repaired {report.repaired} rows; {report.unrepairable} could not be repaired"
    )


def compact(spark: SparkSession, arguments: Namespace) -> None:
    """Compact a store's date partitions that contain many small files."""
    compaction.compact(_existing_store(spark, arguments))


def obsolete(spark: SparkSession, arguments: Namespace) -> None:
    """List a table's directories that no version has referenced within the grace period."""
    version_log = VersionLog(spark, arguments.table)
    if not version_log.number:
        raise ValueError(f"there is no table at {arguments.table}")
    for folder in version_log.obsolete_folders(timedelta(hours=arguments.hours)):
        print(folder)


def _now(arguments: Namespace) -> datetime:
    return arguments.now or datetime.now(UTC)


def _filter_to_period(snapshots: DataFrame, arguments: Namespace) -> DataFrame:
    return filter_time_range(snapshots, arguments.since, arguments.until)


def _database_table(
    arguments: Namespace, balance_as_text: bool = False
) -> DatabaseTable:
    url = arguments.url or os.environ.get("DATABASE_URL")
    if not url:
        raise ValueError("give the database's JDBC address in --url or DATABASE_URL")
    return DatabaseTable(url, arguments.table, arguments.connections, balance_as_text)


def _existing_store(spark: SparkSession, arguments: Namespace) -> BalanceStore:
    if migration.layout_version(spark, arguments.store) != migration.CURRENT_LAYOUT:
        raise ValueError(
            f"there is no store in the current layout at {arguments.store}"
        )
    return BalanceStore(spark, arguments.store)


def _output_result(result: DataFrame, arguments: Namespace) -> None:
    if arguments.json:
        export_json(result, arguments.json, compression="none")
    elif arguments.parquet:
        result.write.parquet(arguments.parquet)
    else:
        to_export_format(result, private=()).show(arguments.show, truncate=False)
