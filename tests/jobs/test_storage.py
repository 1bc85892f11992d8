from pathlib import Path
from unittest.mock import patch

import pytest

from tests.compare import values
from tests.faults import stopped_before_commit
from tests.rows import TICK, day, series
from tidemark.functions.periods import DAY
from tidemark.jobs.compaction import compact
from tidemark.jobs.retention import purge_in_place
from tidemark.jobs.storage import vacuum_table, storage_by_date
from tidemark.sources import versions
from tidemark.sources.store import BalanceStore
from tidemark.sources.tables import DATE
from tidemark.sources.versions import VersionLog

PURGED_AT = day(32)
FAR_FUTURE = day(100_000)


@pytest.fixture
def store(spark, frames, folder):
    """A store with three daily snapshots; the first two are expired as of ``PURGED_AT``."""
    balance_store = BalanceStore(spark, folder, clock=lambda: PURGED_AT)
    balance_store.append(frames.snapshots(series(0, 1, 2)))
    return balance_store


def file_sizes(store):
    return {file: file.stat().st_size for file in Path(store.path).rglob("*.parquet")}


def rows_on_disk(store):
    return [
        row_count
        for _, row_count in values(storage_by_date(store), DATE, "disk_records")
    ]


def test_purged_files_stay_readable_until_grace_period_ends(spark, store):
    pre_purge_df = store.read()
    sizes_before = file_sizes(store)
    purge_in_place(store, PURGED_AT)
    assert vacuum_table(store, PURGED_AT + DAY - TICK) == (0, 0, [])
    assert values(pre_purge_df, "balance") == [0, 1, 2]

    report = vacuum_table(BalanceStore(spark, store.path), PURGED_AT + DAY)
    assert report == (3, sum(sizes_before.values()), [])
    assert not sizes_before.keys() & file_sizes(store).keys()
    assert values(store.read(), "balance") == [2]


def test_vacuum_cleans_compacted_partitions_while_sibling_partitions_are_active(
    frames, store
):
    store.append(frames.snapshots(series(3)))
    compact(store)
    assert rows_on_disk(store) == [4, 1, 1]
    assert vacuum_table(store, FAR_FUTURE).files == 2
    assert rows_on_disk(store) == [2, 1, 1]


def test_vacuum_with_stale_store_handle_keeps_active_files(spark, frames, store):
    stale_store = BalanceStore(spark, store.path)
    store.append(frames.snapshots(series(3)))
    assert vacuum_table(stale_store, FAR_FUTURE) == (0, 0, [])


def test_vacuum_reports_but_keeps_uncommitted_and_other_process_files(
    frames, store, monkeypatch
):
    purge_in_place(store, PURGED_AT)
    monkeypatch.setattr(versions, "_committed_here", set())
    with stopped_before_commit(1):
        store.append(frames.snapshots(series(3)))
    sizes_before = file_sizes(store)

    report = vacuum_table(store, FAR_FUTURE)
    assert (report.files, len(report.left), file_sizes(store)) == (0, 2, sizes_before)


def test_interrupted_vacuum_completes_on_retry(frames, store):
    store.append(frames.snapshots(series(3)))
    purge_in_place(store, PURGED_AT)
    original_delete = VersionLog._delete

    def delete_then_fail(*args):
        original_delete(*args)
        raise OSError("stopped midway")

    with patch.object(VersionLog, "_delete", delete_then_fail), pytest.raises(OSError):
        vacuum_table(store, FAR_FUTURE)
    assert values(store.read(), "balance") == [2]
    assert vacuum_table(store, FAR_FUTURE).files > 0
    assert rows_on_disk(store) == [1]
