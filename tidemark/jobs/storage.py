"""Vacuum files made obsolete by retention and rewrites, and report storage usage."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.store import BalanceStore
from tidemark.sources.tables import DATE, Table
from tidemark.sources.versions import GRACE_PERIOD, CleanupResult

log = logging.getLogger(__name__)


def vacuum_table(
    table: Table, now: datetime, grace: timedelta = GRACE_PERIOD
) -> CleanupResult:
    """Delete files written by this process that have been unreferenced for at least ``grace``.

    The grace period lets in-flight reads of replaced files finish. Live files and in-progress
    writes are never touched, so an interrupted vacuum loses no data and can be rerun to completion.
    Obsolete files from other processes are not deleted, only reported for the table's owner.
    """
    if grace < timedelta(0):
        raise ValueError(f"the grace period must not be negative, not {grace}")
    result = table.versions.clean_up(grace, now)
    log.info(
        "freed %d files with %d bytes in %s", result.files, result.bytes, table.path
    )
    if result.left:
        log.warning(
            "%d obsolete folders in %s are left to its owner",
            len(result.left),
            table.path,
        )
    return result


def storage_by_date(store: BalanceStore) -> DataFrame:
    """Return per-date counts of live rows, and of distinct ids and rows across all data files."""
    live_counts = store.scan().groupBy(DATE).agg(F.count("*").alias("live_records"))
    disk_counts = (
        store.scan_all_files()
        .groupBy(DATE)
        .agg(
            F.count_distinct("id").alias("disk_ids"), F.count("*").alias("disk_records")
        )
    )
    return live_counts.join(disk_counts, DATE, "right").fillna(0)
