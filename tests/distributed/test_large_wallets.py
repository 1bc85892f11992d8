"""Tests that a wallet whose closes exceed the per-task row limit is split across partitions."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, executed_plan, records
from tests.rows import ALICE, BOB, CAROL, snapshot
from tidemark.distributed import dealing
from tidemark.plans.catalogue import QUERIES
from tidemark.sources.inputs import table_path

ROWS_PER_TASK = 100
QUERIES_PER_SERIES = [
    "daily_balances",
    "weekly_balances",
    "max_drawdown",
    "daily_report",
    "daily_report_display",
    "daily_yield",
    "weekly_report",
    "weekly_report_display",
    "weekly_yield",
]


def holdings(wallet, num_tokens, days):
    """Build one snapshot per synthetic token and day."""
    return [
        snapshot(
            day,
            99 - day + n,
            wallet=wallet,
            symbol=f"T{n}",
            token_address=f"0x{n:040x}",
        )
        for n in range(num_tokens)
        for day in days
    ]


def run_with_small_partitions(frames, folder, monkeypatch, rows, name, **parameters):
    """Return a query's result with small partitions, asserting it matches the default result."""
    frames.deliver(table_path(folder, "balances"), "balances", rows)
    expected = records(QUERIES[name](frames.spark, folder, **parameters))
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(dealing, "MAX_ROWS_PER_READER", ROWS_PER_TASK)
    result_df = QUERIES[name](frames.spark, folder, **parameters)
    assert expected
    assert_same(records(result_df), expected)
    return result_df


@pytest.mark.parametrize("name", QUERIES_PER_SERIES)
def test_large_wallet_is_split_across_partitions(frames, folder, monkeypatch, name):
    days = range(0, 80, 2)
    rows = holdings(ALICE, 30, days) + holdings(BOB, 1, days[:10])
    result_df = run_with_small_partitions(frames, folder, monkeypatch, rows, name)
    result_rows = records(result_df.withColumn("task", F.spark_partition_id()))
    partition_ids = [row["task"] for row in result_rows if row["wallet"] == ALICE]
    assert max(map(partition_ids.count, set(partition_ids))) <= len(partition_ids) / 3


@pytest.mark.parametrize("days", [2, 5, 6, 7])
def test_large_wallet_keeps_latest_days_across_all_symbols(
    frames, folder, monkeypatch, days
):
    rows = [
        *holdings(ALICE, 30, [0, 1, 5, 6]),
        *holdings(ALICE, 1, [6, 6.5, 40]),
        *holdings(None, 30, [0, 1, 2, 3]),
        *holdings(BOB, 60, [0, 9]),
        *holdings(CAROL, 1, range(8)),
        *(snapshot(day, day, symbol=None) for day in (0, 1, 6, 40)),
        snapshot(0, symbol="T0", queried_at=None),
        snapshot(6, symbol="T1", id=None),
    ]
    result_df = run_with_small_partitions(
        frames, folder, monkeypatch, rows * 2, "daily_report", days=days
    )
    # No large wallet has more than five days, and Spark eliminates an anti join with no rows to remove.
    assert ("LeftAnti" in executed_plan(result_df)) == (days <= 5)


def test_report_for_single_large_wallet_is_sorted(frames, folder, monkeypatch):
    rows = holdings(ALICE, 30, range(5)) + holdings(BOB, 30, range(9))
    params = {"days": 3, "wallet": ALICE}
    result_df = run_with_small_partitions(
        frames, folder, monkeypatch, rows, "daily_report", **params
    )
    sort_keys = [(row["symbol"], -row["day"].timestamp()) for row in records(result_df)]
    assert len(sort_keys) == 60 and sort_keys == sorted(sort_keys)


def test_skewed_wallet_with_few_closes_is_not_split(frames, folder, monkeypatch):
    rows = holdings(ALICE, 2, [n / 64 for n in range(256)])
    result_df = run_with_small_partitions(
        frames, folder, monkeypatch, rows, "daily_report"
    )
    assert "Join" not in executed_plan(result_df)
