"""Tests for live view results, per-batch I/O and incremental reads from a store."""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same, only, records, run_sql, values
from tests.rows import (
    BOB,
    GOLD,
    MAX_AMOUNT,
    SILVER,
    batch,
    rpc_call,
    day,
    poll,
    series,
    snapshot,
)
from tidemark.functions.periods import MINUTE
from tidemark.jobs.compaction import compact
from tidemark.plans import streams, streams_sql
from tidemark.plans.catalogue import QUERIES
from tidemark.sources.inputs import table_path
from tidemark.sources.store import BalanceStore
from tidemark.sources.tables import Table
from tidemark.streaming.progress import ProgressLog

KEYED_STREAMS = [
    "stream_latest_balances",
    "stream_dashboard",
    "stream_token_holdings",
    "stream_feed_sessions",
    "stream_weekly_report",
]
CLOSE_STREAMS = ["stream_closes", "stream_watermarked_closes"]


@pytest.fixture
def data_dir(tmp_path):
    return str(tmp_path / "data")


@pytest.fixture
def deliver(frames, data_dir):
    return lambda table, rows: frames.deliver(table_path(data_dir, table), table, rows)


@pytest.mark.parametrize(
    "name", [*KEYED_STREAMS, *CLOSE_STREAMS, "upsert_latest_balances"]
)
def test_single_row_batch_has_bounded_writes_and_no_series_scan(
    spark, data_dir, folder, deliver, name
):
    def count_rows_written():
        """Return the total number of Parquet rows and of state store row updates."""
        file_rows = sum(
            pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet")
        )
        return file_rows, sum(
            values(ProgressLog(spark, folder).read(), "state_updated")
        )

    deliver("balances", [snapshot(0, wallet=str(i)) for i in range(200)])
    deliver("snapshot_batches", [])
    QUERIES[name](spark, data_dir, output=folder)
    rows_before, updates_before = count_rows_written()

    deliver("balances", [snapshot(0.5, wallet="7")])
    deliver("snapshot_batches", [batch(1, [snapshot(1, wallet="7")])])
    original_load, loaded_tables = Table._load, []

    def load_spy(table, folders):
        if spark.streams.active:
            loaded_tables.append(Path(table.path).name)
        return original_load(table, folders)

    with patch.object(Table, "_load", load_spy):
        QUERIES[name](spark, data_dir, output=folder)
    rows_after, updates_after = count_rows_written()
    assert rows_before + updates_before >= 200
    assert (
        rows_before < rows_after <= rows_before + 2
        and updates_after <= updates_before + 3
    )
    # The totals table has only one row per token.
    assert loaded_tables == (["totals"] if name == "stream_token_holdings" else [])


def test_balance_streams_handle_store_appends_and_compaction(
    spark, frames, data_dir, folder, tmp_path
):
    names = [*KEYED_STREAMS[:-1], *CLOSE_STREAMS, "stream_move_alerts"]
    store = BalanceStore(spark, table_path(data_dir, "balances"))
    reference_dir = str(tmp_path / "plain")

    def append(rows):
        store.append(frames.snapshots(rows))
        frames.deliver(table_path(reference_dir, "balances"), "balances", rows)

    def restart_and_verify(name):
        actual_rows = records(QUERIES[name](spark, data_dir, output=f"{folder}/{name}"))
        assert_same(
            actual_rows, run_sql(getattr(streams_sql, name.upper()), reference_dir)
        )

    with ThreadPoolExecutor(len(names)) as pool:
        append(series(1, 2))
        append(series(5, wallet=BOB))
        list(pool.map(restart_and_verify, names))
        append([])
        assert compact(store)
        list(pool.map(restart_and_verify, names))
        append(
            [
                snapshot(0.5, 4),
                snapshot(9, 3, wallet=BOB, token_address=SILVER, symbol="SLV"),
            ]
        )
        list(pool.map(restart_and_verify, names))


def test_dashboard_counts_distinct_symbols_case_sensitively(
    spark, data_dir, folder, deliver
):
    for rows in (
        [snapshot(3), snapshot(3)],
        [snapshot(1, symbol="gld"), snapshot(0, wallet=BOB)],
    ):
        deliver("balances", rows)
        summary = only(streams.stream_dashboard(spark, data_dir, folder))
    assert summary == {
        "wallet_count": 2,
        "token_count": 2,
        "records": 4,
        "last_query": day(3),
    }


def test_totals_retract_replaced_holdings_after_overflow(
    spark, data_dir, folder, deliver
):
    def get_totals():
        holdings_df = streams.stream_token_holdings(spark, data_dir, folder)
        return values(
            holdings_df, "token_address", "wallets", "holders", "total_balance"
        )

    overflow_keys = [{"wallet": str(i), "token_address": SILVER} for i in range(11)]
    deliver(
        "balances",
        [
            *series(1, "2.75"),
            *(snapshot(0, MAX_AMOUNT, **key) for key in overflow_keys),
        ],
    )
    assert get_totals() == [(GOLD, 1, 1, Decimal("2.75")), (SILVER, 11, 11, None)]

    deliver("balances", [snapshot(0.5, 9), snapshot(0, "-0.5", wallet=BOB)])
    deliver("balances", [snapshot(1, 0, **key) for key in overflow_keys[1:]])
    assert get_totals() == [
        (GOLD, 2, 1, Decimal("2.25")),
        (SILVER, 11, 1, Decimal(MAX_AMOUNT)),
    ]


def test_rpc_call_is_counted_once_per_sliding_window(spark, data_dir, deliver):
    failed = rpc_call("symbol", None, called_at=day(0) + 4 * MINUTE, latency_ms=70)
    unsent = rpc_call("symbol", None, endpoint=None)
    deliver("rpc_calls", [rpc_call("symbol", "GLD"), failed, failed, unsent])
    metrics_df = streams.stream_endpoint_errors(spark, data_dir)
    assert values(
        metrics_df, "period_start", "calls", "error_rate", "max_latency_ms"
    ) == [
        *((day(0) + minutes * MINUTE, 1, 0.0, 10) for minutes in range(-4, 0)),
        (day(0), 2, 0.5, 70),
        *((day(0) + minutes * MINUTE, 1, 1.0, 70) for minutes in range(1, 5)),
    ]
