import os
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from tests.compare import executed_plan, only, values
from tests.faults import stopped_before_commit
from tests.rows import ALICE, MAX_AMOUNT, day, series, snapshot
from tidemark.functions.periods import DAY, HOUR
from tidemark.operators.history import filter_time_range
from tidemark.sources import tables, versions
from tidemark.sources.inputs import read_path
from tidemark.sources.store import BalanceStore, register_temp_view
from tidemark.sources.tables import KeyedTable, Table

SCHEMA = "key string, at timestamp, value int"


@pytest.fixture
def reopen(spark, folder):
    return lambda: Table(spark, folder, SCHEMA, dated_by="at")


@pytest.fixture
def rows(frames):
    return lambda *data: frames.of(
        SCHEMA, [(key, day(at), value) for key, at, value in data]
    )


def test_interrupted_write_leaves_table_unchanged(reopen, rows):
    reopen().append(rows(("a", 0, 1)), step=1)
    with stopped_before_commit(1):
        reopen().replace(rows(("b", 0, 2)), step=2)

    table = reopen()
    assert (values(table.read(), "key"), table.notes) == (["a"], {"step": 1})
    assert len(table.versions.obsolete_folders()) == 1


def test_upsert_rewrites_only_folders_with_matching_keys(reopen, rows):
    table = reopen()
    table.append(rows(("a", 0, 1), ("b", 0, 1), ("c", 1, 1)))
    table.append(rows(("d", 0, 1)))
    before_df = table.read()

    table.upsert(rows(("a", 0, 2), ("e", 1, 2)), ["key"])

    after_df = reopen().read()
    assert values(after_df, "key", "value") == [
        ("a", 2),
        ("b", 1),
        ("c", 1),
        ("d", 1),
        ("e", 2),
    ]
    assert len(set(before_df.inputFiles()) - set(after_df.inputFiles())) == 1
    assert values(before_df, "value") == [1, 1, 1, 1]


def test_rejects_concurrent_writer(reopen, rows):
    first_writer, second_writer = reopen(), reopen()
    first_writer.append(rows(("a", 0, 1)))
    with pytest.raises(FileExistsError):
        second_writer.append(rows(("b", 0, 1)))
    assert values(reopen().read(), "key") == ["a"]


def test_writer_deletes_only_its_own_folders_after_grace_period(
    reopen, rows, folder, monkeypatch
):
    reopen().replace(rows(("earlier", 0, 0)))
    (other_writer_folder,) = Path(folder).glob("write=*")
    table = reopen()
    for value in range(4):
        table.replace(rows(("a", 0, value)))
    assert len(list(Path(folder).glob("write=*"))) == 5

    monkeypatch.setattr(versions, "GRACE_PERIOD", timedelta(0))
    table.append(rows(("b", 0, 4)))
    assert other_writer_folder.exists()
    assert len(list(Path(folder).glob("write=*"))) == 3
    assert values(reopen().read(), "value") == [3, 4]


def test_folder_retention_starts_at_replacement(reopen, rows, folder):
    def backdate_files_one_day():
        for path in Path(folder).rglob("*"):
            os.utime(path, (0, path.stat().st_mtime - DAY.total_seconds()))

    reopen().replace(rows(("a", 0, 0)))
    (first_folder,) = Path(folder).glob("write=*")
    backdate_files_one_day()
    reopen().replace(rows(("a", 0, 1)))
    assert reopen().versions.obsolete_folders(unused_for=HOUR) == []
    backdate_files_one_day()
    assert reopen().versions.obsolete_folders(unused_for=HOUR) == [str(first_folder)]


@pytest.mark.parametrize(("stored", "folders"), [(100, 2), (2, 1)])
def test_keyed_table_compaction_preserves_rows(
    spark, rows, folder, monkeypatch, stored, folders
):
    monkeypatch.setattr(tables, "CROWDED_FOLDERS", 3)
    table = KeyedTable(spark, folder, SCHEMA, ["key"])
    table.put(rows(*((str(key), 0, 0) for key in range(stored))))
    table.put(rows(("0", 0, 1), ("0", 0, 2), ("new", 0, 3)))
    table.put(rows(("0", 0, 4)))
    assert values(table.rows_of(rows(("0", 0, 9), ("1", 0, 9))), "value") == [0, 4]

    table.put(rows(("new", 0, 5), ("new", 0, 6)))
    assert len(table.versions.folders) == folders
    assert values(table.read(), "value") == [*[0] * (stored - 1), 4, 5, 6]


def test_rejects_creating_table_over_plain_parquet(frames, reopen, rows, folder):
    frames.deliver(folder, SCHEMA, [("a", day(0), 1)])
    with pytest.raises(ValueError, match="plain Parquet"):
        reopen().append(rows(("b", 0, 1)))


def test_store_preserves_precision_and_derives_columns(spark, frames, folder):
    row = snapshot(9.5, MAX_AMOUNT, wallet=ALICE.upper(), raw_balance=str(2**256 - 1))
    BalanceStore(spark, folder).insert(frames.snapshots([row]))

    register_temp_view(BalanceStore(spark, folder).scan())
    stored = only(spark.sql("SELECT * FROM token_balances"))
    assert (stored["balance"], stored["raw_balance"]) == (
        Decimal(MAX_AMOUNT),
        row["raw_balance"],
    )
    assert (stored["day_bucket"], stored["week_bucket"]) == (day(9), day(7))
    assert stored["wallet"] == ALICE


def test_generated_ids_are_unique_and_increasing(
    spark, frames, folder, many_partitions
):
    BalanceStore(spark, folder).append(frames.snapshots([snapshot(0, 0, id=10**15)]))
    for balance in (1, 2):
        BalanceStore(spark, folder).insert(
            frames.snapshots(series(*[balance] * 12) * 3)
        )

    ids, balances = zip(*values(BalanceStore(spark, folder).read(), "id", "balance"))
    assert len(set(ids)) == 73
    assert list(balances) == sorted(balances)


def test_write_tracks_row_count_and_max_id_without_table_scan(spark, frames, folder):
    store = BalanceStore(spark, folder)
    with patch.object(Table, "_load", side_effect=AssertionError("the table was read")):
        assert (
            store.append(frames.snapshots([snapshot(0, id=70), snapshot(1, id=-3)]))
            == 2
        )
        assert store.insert(frames.snapshots(series(1, 2, 3))) == 3
        assert store.insert(frames.snapshots([])) == 0
    assert store.notes[tables.LAST_ID] == values(store.read(), "id")[-1] > 72


def test_ids_of_deleted_rows_are_not_reused(spark, frames, folder):
    store = BalanceStore(spark, folder)
    store.append(frames.snapshots([snapshot(0, id=1), snapshot(0, id=900)]))
    store.replace(store.read().filter("id = 1"))
    store.insert(frames.snapshots([snapshot(1)]))
    assert values(store.read(), "id")[-1] > 900


def test_small_key_lookup_is_pushed_down(spark, rows, folder, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    table = KeyedTable(spark, folder, SCHEMA, ["key"])
    table.put(rows(*((str(key), 0, key) for key in range(300))))
    assert "EqualTo(key,7)" in executed_plan(table.rows_of(rows(("7", 0, 0))))
    assert table.rows_of(table.read().filter("value > 0")).count() == 299


def test_null_in_required_column_fails_entire_write(spark, frames, folder):
    snapshots_df = frames.snapshots([snapshot(0), snapshot(1, symbol=None)])
    with pytest.raises(PySparkException, match="a snapshot has no symbol"):
        BalanceStore(spark, folder).insert(snapshots_df)
    assert not BalanceStore(spark, folder).exists


def test_time_filter_prunes_date_partitions(spark, frames, folder):
    BalanceStore(spark, folder).insert(frames.snapshots(series(0, 1, 2, 3)))
    filtered_df = filter_time_range(
        read_path(spark, folder, "balances"), day(1), day(2)
    )
    assert values(filtered_df, "balance") == [1]
    assert "PartitionFilters: [isnotnull(snapshot_date" in executed_plan(filtered_df)
