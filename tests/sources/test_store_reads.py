"""Tests for wallet and token lookups in the date-partitioned store that the pollers write to."""

import duckdb
import pytest

from tests.compare import executed_plan, values
from tests.rows import ALICE, GOLD, SILVER, snapshot
from tidemark.jobs.compaction import compact
from tidemark.jobs.indexing import UNKNOWN_WALLET, scan_with_metrics
from tidemark.operators.history import filter_balances
from tidemark.sources.indexed import TOKEN_KEY, Granularity
from tidemark.sources.inputs import read_path
from tidemark.sources.schemas import BALANCES
from tidemark.sources.store import BalanceStore
from tidemark.sources.tables import Table

ROWS_PER_TOKEN = 10_000


@pytest.fixture(scope="module")
def path(spark, frames, tmp_path_factory):
    """Write one skewed date partition where a wallet with two tokens has half of the rows."""
    hot_wallet_rows = [
        snapshot(i / ROWS_PER_TOKEN, token_address=token, symbol=symbol)
        for i in range(ROWS_PER_TOKEN)
        for token, symbol in ((GOLD, "GLD"), (SILVER, "SLV"))
    ]
    other_rows = [
        snapshot(0, wallet=f"0x{i:040x}") for i in range(len(hot_wallet_rows))
    ]
    store_path = str(tmp_path_factory.mktemp("store"))
    BalanceStore(spark, store_path).append(
        frames.snapshots(hot_wallet_rows + other_rows)
    )
    return store_path


@pytest.fixture
def stored(spark, path):
    return read_path(spark, path, "balances")


def test_wallet_and_token_filters_are_pushed_down(stored, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = executed_plan(filter_balances(stored, ALICE.upper(), token_address=GOLD))
    assert (
        f"EqualTo(wallet,{ALICE})" in plan
        and f"EqualTo(token_key,{GOLD.lower()})" in plan
    )


def test_skips_pages_of_other_wallets_and_tokens(stored):
    scan = scan_with_metrics(
        filter_balances(stored, ALICE, token_address=SILVER.upper())
    )
    assert scan.rows.count() == ROWS_PER_TOKEN
    assert scan.rows_fetched <= ROWS_PER_TOKEN + 2 * Granularity.page
    assert (
        scan_with_metrics(filter_balances(stored, f"0x{7:040x}")).rows_fetched
        <= Granularity.page
    )


def test_bloom_filter_is_written_and_skips_unknown_wallets(stored, path):
    metadata = duckdb.sql(f"FROM parquet_metadata('{path}/write=*/*/*.parquet')")
    offsets = (
        metadata.filter("path_in_schema = 'wallet'")
        .select("bloom_filter_offset")
        .fetchall()
    )
    assert offsets and all(offset for (offset,) in offsets)
    for wallet in (UNKNOWN_WALLET, f"0x{7:040x}0"):
        assert scan_with_metrics(filter_balances(stored, wallet)).rows_fetched == 0


def test_files_without_token_key_are_queryable_and_backfilled_by_compaction(
    spark, frames, folder
):
    def read_gold_balances():
        gold_df = filter_balances(
            read_path(spark, folder, "balances"), token_address=GOLD.upper()
        )
        return values(gold_df, "balance", TOKEN_KEY)

    old_schema_df = frames.snapshots(
        [snapshot(0, 1), snapshot(0, 9, token_address=SILVER)]
    )
    Table(spark, folder, BALANCES, dated_by="queried_at").append(old_schema_df)
    BalanceStore(spark, folder).insert(frames.snapshots([snapshot(0.5, 2)]))
    assert read_gold_balances() == [(1, None), (2, GOLD.lower())]
    assert compact(BalanceStore(spark, folder))
    assert read_gold_balances() == [(1, GOLD.lower()), (2, GOLD.lower())]
