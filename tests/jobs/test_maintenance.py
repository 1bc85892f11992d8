from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same, records, values
from tests.faults import stopped_before_commit
from tests.rows import BOB, SILVER, TICK, day, series, snapshot
from tidemark.jobs import retention
from tidemark.jobs.compaction import CROWDED_FOLDERS, compact, compact_if_fragmented
from tidemark.sources.inputs import read_path
from tidemark.sources.schemas import BALANCE_COLUMNS
from tidemark.sources.store import BalanceStore
from tidemark.sources.tables import Table


@pytest.fixture
def reopen(spark, folder):
    return lambda: BalanceStore(spark, folder)


def legacy_row(when, balance_text, **overrides):
    return snapshot(when, **overrides) | {"balance": balance_text}


def test_purge_uses_exact_cutoff_timestamp(frames, reopen):
    rows = [
        snapshot(0, 0),
        snapshot(day(1.5) - TICK, 1),
        snapshot(1.5, 2),
        snapshot(40, 3),
    ]
    assert retention.purge_expired(frames.snapshots(rows), reopen(), now=day(31.5)) == 2
    assert values(reopen().read(), "balance") == [2, 3]


def test_purge_in_place_recovers_from_interruption_and_keeps_newer_files(
    frames, reopen
):
    reopen().insert(frames.snapshots([*series(0, 1, 3), snapshot(1.5, 2)]))
    files_before = set(reopen().read().inputFiles())
    with stopped_before_commit(1):
        retention.purge_in_place(reopen(), now=day(31.5))

    assert [retention.purge_in_place(reopen(), now=day(31.5)) for _ in range(2)] == [
        2,
        0,
    ]
    assert values(reopen().read(), "balance") == [2, 3]
    assert len(files_before & set(reopen().read().inputFiles())) == 1


def test_downsampling_keeps_old_daily_closes_and_all_recent_rows(frames, reopen):
    expected = [
        snapshot(0.2, 1),
        snapshot(0.1, 1, token_address=SILVER),
        snapshot(1.1, 1, wallet=BOB),
    ]
    expected += [snapshot(1.5, 1), snapshot(1.6, 1), snapshot(2.1, 1), snapshot(2.2, 1)]
    reopen().append(frames.snapshots([*expected, snapshot(0.1, 0), snapshot(1.1, 0)]))

    assert [
        retention.downsample_in_place(reopen(), now=day(31.5)) for _ in range(2)
    ] == [2, 0]
    assert_same(records(reopen().read().select(*BALANCE_COLUMNS)), expected)


def test_compaction_sorts_fragmented_partitions_and_skips_others(frames, reopen):
    reopen().insert(frames.snapshots([snapshot(0, wallet=BOB), snapshot(1)]))
    for day_offset in (0.5, 0.2):
        reopen().insert(frames.snapshots([snapshot(day_offset)]))
    rows_before = records(reopen().read())
    files_before = set(reopen().read().inputFiles())
    with stopped_before_commit(1):
        compact(reopen())

    assert [compact(reopen()) for _ in range(2)] == [{"2026-02-02": 3}, {}]
    assert_same(records(reopen().read()), rows_before)
    (new_file,) = set(reopen().read().inputFiles()) - files_before
    compacted = pq.ParquetFile(urlparse(new_file).path).read()
    assert compacted["queried_at"].to_pylist() == [day(0.2), day(0.5), day(0)]


def test_compaction_uses_one_task_per_date_partition(frames, reopen):
    for _ in range(2):
        reopen().append(frames.snapshots(series(*range(12), every=3)))
    compact(reopen())
    task_ids = [
        file.rpartition("/part-")[2][:5] for file in reopen().read().inputFiles()
    ]
    assert len(task_ids) == len(set(task_ids)) == 12
    assert reopen().read().count() == 24


def test_large_partition_is_compacted_into_multiple_files(frames, reopen):
    for _ in range(5):
        reopen().insert(frames.snapshots(snapshot(n / 100) for n in range(40)))
    compact(reopen(), rows_per_file=50)
    assert 1 < len(reopen().read().inputFiles()) <= 4
    assert reopen().read().count() == 200
    files_by_time = [
        file for _, file in values(reopen().row_locations(), "queried_at", "file")
    ]
    assert files_by_time == sorted(files_by_time)


def test_partition_is_auto_compacted_at_fragmentation_threshold(spark, frames, folder):
    table = Table(spark, folder, "at timestamp", dated_by="at")
    df = frames.of("at timestamp", [(day(0),)])
    folder_counts = []
    for _ in range(CROWDED_FOLDERS):
        table.append(df)
        compact_if_fragmented(table)
        folder_counts += table.dates.values()
    assert folder_counts == [*range(1, CROWDED_FOLDERS), 1]
    assert table.read().count() == CROWDED_FOLDERS
