"""Retention jobs that purge or downsample old snapshots.

Results are committed atomically, so an interrupted run loses no data. Files from earlier versions
are not deleted here; see ``tidemark.jobs.storage``.
"""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.distributed.dealing import latest_by_wallet
from tidemark.functions.periods import DAY, day_bucket, to_utc
from tidemark.operators.history import filter_time_range
from tidemark.sources.store import BalanceStore

log = logging.getLogger(__name__)

RETENTION_DAYS = 30


def purge_expired(
    snapshots: DataFrame,
    target: BalanceStore,
    now: datetime,
    retention_days: int = RETENTION_DAYS,
) -> int:
    """Overwrite ``target`` with the unexpired snapshots. Return the number of rows dropped."""
    cutoff = _cutoff(now, retention_days)
    target.replace(filter_time_range(snapshots, start=cutoff))
    return _log_removed(filter_time_range(snapshots, end=cutoff).count(), cutoff)


def purge_in_place(
    store: BalanceStore, now: datetime, retention_days: int = RETENTION_DAYS
) -> int:
    """Purge a store in place: logically delete older dates and rewrite only the cutoff date."""
    cutoff = _cutoff(now, retention_days)
    dates = _dates_up_to(store, cutoff)
    old_df = store.read(dates)
    store.replace(filter_time_range(old_df, start=cutoff), dates)
    return _log_removed(filter_time_range(old_df, end=cutoff).count(), cutoff)


def downsample_history(
    snapshots: DataFrame,
    target: BalanceStore,
    now: datetime,
    retention_days: int = RETENTION_DAYS,
) -> int:
    """Overwrite ``target`` with the downsampled snapshots. Return the number of rows dropped."""
    cutoff = _cutoff(now, retention_days)
    target.replace(downsample_snapshots(snapshots, cutoff))
    return _log_removed(snapshots.count() - target.read().count(), cutoff)


def downsample_in_place(
    store: BalanceStore, now: datetime, retention_days: int = RETENTION_DAYS
) -> int:
    """Downsample a store in place, leaving date partitions after the cutoff untouched."""
    cutoff = _cutoff(now, retention_days)
    dates = _dates_up_to(store, cutoff)
    old_df = store.read(dates)
    store.replace(downsample_snapshots(old_df, cutoff), dates)
    return _log_removed(old_df.count() - store.read(dates).count(), cutoff)


def downsample_snapshots(snapshots: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep all snapshots at or after ``cutoff`` and only the daily closes before it.

    A close is kept per contract and symbol, so reports grouped by either key are unchanged.
    """
    cutoff = to_utc(cutoff)
    next_midnight = cutoff.replace(hour=0, minute=0, second=0, microsecond=0) + DAY
    keys = ("wallet", "token_address", "symbol")
    value_columns = [name for name in snapshots.columns if name not in keys]
    old_days_df = filter_time_range(snapshots, end=next_midnight).withColumn(
        "day", day_bucket(F.col("queried_at"))
    )
    old_closes_df = filter_time_range(
        latest_by_wallet(old_days_df, (*keys, "day"), value_columns).drop("day"),
        end=cutoff,
    )
    return filter_time_range(snapshots, start=cutoff).unionByName(old_closes_df)


def _cutoff(now: datetime, days: int) -> datetime:
    if days < 0:
        raise ValueError(f"days must not be negative, not {days}")
    return to_utc(now) - timedelta(days=days)


def _dates_up_to(store: BalanceStore, cutoff: datetime) -> set[str]:
    return {date for date in store.dates if date <= cutoff.date().isoformat()}


def _log_removed(removed_count: int, cutoff: datetime) -> int:
    log.info("removed %d snapshots from before %s", removed_count, cutoff.isoformat())
    return removed_count
