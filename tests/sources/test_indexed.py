from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest

from tests.compare import assert_same, executed_plan, records, values
from tests.rows import ALICE, GOLD, SILVER, day, snapshot
from tidemark.jobs.indexing import scan_with_metrics
from tidemark.operators import history
from tidemark.plans import maintenance
from tidemark.sources.folders import Folder
from tidemark.sources.indexed import Granularity, IndexedStore
from tidemark.sources.inputs import read_path
from tidemark.sources.schemas import BALANCE_COLUMNS

SMALL_GRANULARITY = Granularity(shard=3000, row_group=500, page=100)
# Skewed data: one wallet holds a third of the rows, under lowercase and uppercase addresses.
HOT_WALLET_SNAPSHOTS = [
    snapshot(number / 100, number, wallet=wallet, token_address=token)
    for number in range(1000)
    for wallet in (ALICE, ALICE.upper())
    for token in (GOLD, SILVER)
]
OTHER_SNAPSHOTS = [
    snapshot(number % 8, wallet=f"0x{number // 8 * 4:040x}") for number in range(8000)
]


@pytest.fixture(scope="module")
def path(spark, frames, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("indexed"))
    IndexedStore(spark, store_dir, SMALL_GRANULARITY).append(
        frames.snapshots(HOT_WALLET_SNAPSHOTS + OTHER_SNAPSHOTS)
    )
    return store_dir


@pytest.fixture
def stored(spark, path):
    return read_path(spark, path, "balances")


def test_every_row_is_stored_unchanged(stored):
    assert_same(
        records(stored.select(*BALANCE_COLUMNS)), HOT_WALLET_SNAPSHOTS + OTHER_SNAPSHOTS
    )


@pytest.mark.parametrize("read", [history.wallet_history, history.latest_token_balance])
def test_wallet_and_token_filters_are_pushed_down(stored, configure, read):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = executed_plan(read(stored, ALICE.upper(), GOLD))
    assert (
        f"EqualTo(wallet_key,{ALICE})" in plan
        and f"EqualTo(token_key,{GOLD.lower()})" in plan
    )


def test_wallet_token_and_time_filters_enable_data_skipping(stored):
    filters = [(), (GOLD.upper(),), (GOLD, day(2), day(3))]
    for filter_args, count in zip(filters, (4000, 2000, 200)):
        scan = scan_with_metrics(
            history.wallet_rows(stored, ALICE.upper(), *filter_args)
        )
        assert (
            scan.rows.count()
            == count
            <= scan.rows_fetched
            <= count + 4 * SMALL_GRANULARITY.page
        )
        assert scan.files_opened < len(stored.inputFiles())


def test_bloom_filters_prune_row_groups_for_missing_wallet(
    spark, stored, path, configure
):
    missing_wallet = f"0x{2001:040x}"
    assert (
        scan_with_metrics(history.wallet_rows(stored, missing_wallet)).rows_fetched == 0
    )
    chunks = duckdb.sql(f"FROM parquet_metadata('{path}/**/*.parquet')")
    assert all(
        chunks.filter("path_in_schema = 'wallet_key'").df()["bloom_filter_offset"] > 0
    )

    configure("parquet.filter.bloom.enabled", "false")
    assert (
        scan_with_metrics(
            history.wallet_rows(read_path(spark, path, "balances"), missing_wallet)
        ).rows_fetched
        > 0
    )


def test_appends_are_idempotent_and_read_newest_first_with_case_preserved(
    spark, frames, folder
):
    store = IndexedStore(spark, folder, Granularity(shard=2))
    store.append(frames.snapshots([snapshot(1, 1), *OTHER_SNAPSHOTS[:9]]))
    incremental_df = frames.snapshots(
        [snapshot(2, 2, token_address=GOLD.upper()), snapshot(0, 3)]
    )
    with patch.object(Folder, "_rename", side_effect=OSError("stopped")), pytest.raises(
        OSError
    ):
        store.append(incremental_df, load="later")
    assert store.scan().count() == 10

    store.append(incremental_df, load="later")
    store.append(incremental_df, load="later")
    actual = records(history.wallet_history(store.scan(), ALICE, GOLD.lower()))
    assert [(row["balance"], row["token_address"]) for row in actual] == [
        (2, GOLD.upper()),
        (1, GOLD),
        (3, GOLD),
    ]
    assert set(values(store.scan(), "shards")) == {1, 5}


def test_append_rejects_directory_with_unrelated_data(spark, frames, folder):
    frames.deliver(folder, "balances", [snapshot(0)])
    with pytest.raises(ValueError, match="other data"):
        IndexedStore(spark, folder).append(frames.snapshots([]))
    assert len(list(Path(folder).iterdir())) == 1


def test_read_amplification_is_bounded_on_large_sample(spark, large_sample_dir):
    # Allow one extra page at each end of both the wallet-token row range and the wallet row range.
    max_extra_rows = 4 * Granularity().page
    for scan in records(maintenance.index_store(spark, large_sample_dir)):
        assert (
            0
            <= scan["rows_fetched"] - scan["records"]
            <= max_extra_rows
            < scan["store_records"] / 50
        )
