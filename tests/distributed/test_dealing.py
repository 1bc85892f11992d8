"""Tests that aggregating a longer history increases the task count rather than the task size."""

from contextlib import contextmanager
from unittest.mock import Mock
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, executed_plan, records, values
from tests.rows import ALICE, BOB, GOLD, NODE, OTHER_NODE, snapshot
from tidemark.distributed import dealing
from tidemark.distributed.newest import newest
from tidemark.jobs.publishing import CLOSES, ReportSet
from tidemark.operators import closes, reports
from tidemark.plans.catalogue import QUERIES
from tidemark.sources.inputs import read_input, read_path, table_path

ROWS_PER_TASK = 20
QUERIES_PER_WALLET = [
    "daily_balances",
    "latest_by_token",
    "chart_series",
    "page_period_yield",
    "max_drawdown",
    "weekly_balances",
    "daily_report",
    "daily_report_display",
    "daily_yield",
    "weekly_report",
    "weekly_report_display",
    "weekly_yield",
    "latest_balances",
]
QUERIES_OVER_ONE_ROW_GROUP = [
    "latest_balances",
    "daily_balances",
    "weekly_balances",
    "daily_report",
    "daily_report_display",
    "daily_yield",
    "weekly_report",
    "weekly_report_display",
    "weekly_yield",
]


def write_long_history(frames, folder, monkeypatch):
    """Write tables where no series repeats within a scan task. Return the expected task count."""
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", ROWS_PER_TASK)
    num_tasks = 4 * (frames.spark.sparkContext.defaultParallelism + 4)
    # Synthetic wallet addresses.
    wallets = [f"0x{n:040x}" for n in range(1, num_tasks * ROWS_PER_TASK // 4 + 1)]
    polls = (
        [snapshot(day, day, wallet=wallet) for wallet in wallets]
        for day in (1, 1.5, 2, 8)
    )
    files = [
        *(("balances", rows) for rows in polls),
        ("snapshot_batches", []),
        ("watch_wallets", enumerate(wallets)),
        ("watch_tokens", [(1, "Gold", GOLD, 2)]),
        ("rpc_endpoints", [(1, NODE), (2, OTHER_NODE)]),
    ]
    for name, rows in files:
        frames.deliver(table_path(folder, name), name, rows)
    monkeypatch.setattr("tidemark.sources.inputs.HISTORY_SPLIT_BYTES", 2**20)
    return num_tasks


@contextmanager
def task_counts(spark):
    """Yield a set that is populated on exit with the task count of each stage in the block."""
    context = spark.sparkContext
    job_group = uuid4().hex
    counts = set()
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    counts.update(stage.numTasks for stage in stages if stage)


@pytest.fixture
def tasks(frames, folder, monkeypatch):
    return write_long_history(frames, folder, monkeypatch)


@pytest.mark.parametrize("name", QUERIES_PER_WALLET)
def test_sort_partitions_are_sized_by_row_count(
    spark, folder, tasks, monkeypatch, name
):
    result_df = QUERIES[name](spark, folder)
    _, *pre_shuffle_plans = executed_plan(result_df).split("Exchange")
    assert result_df.rdd.getNumPartitions() == tasks
    assert len(pre_shuffle_plans) == 1 and "Sort" not in pre_shuffle_plans[0]
    monkeypatch.undo()
    assert_same(records(result_df), records(QUERIES[name](spark, folder)))


def test_stream_bootstrap_partitions_are_sized_by_row_count(spark, folder, tasks):
    with task_counts(spark) as counts:
        result_df = QUERIES["stream_weekly_report"](spark, folder)
    assert tasks in counts
    assert values(result_df, "previous_balance", "current_balance") == [(2, 8)] * (
        5 * tasks
    )


@pytest.mark.parametrize(
    "columns", [["balance"], ["balance", "token_address", "queried_at"]]
)
def test_skewed_wallets_are_aggregated_before_repartition(
    spark, frames, folder, tasks, columns
):
    skewed = [
        snapshot(n // 2, n, wallet=wallet)
        for wallet in (ALICE, None)
        for n in range(100)
    ]
    invalid = [
        snapshot(60, id=None),
        snapshot(0, queried_at=None),
        snapshot(0, symbol=None),
    ]
    frames.deliver(
        table_path(folder, "balances"), "balances", skewed + invalid + skewed[-1:]
    )
    history_df = read_input(spark, folder, "balances")
    result_df = dealing.latest_by_wallet(history_df, closes.BY_SYMBOL, columns)
    upstream_plan = executed_plan(result_df).partition("Exchange")[2]
    assert (
        "Union" in upstream_plan
        and "partial_max" in upstream_plan.rpartition("Exchange")[2]
    )
    assert_same(
        records(result_df), records(newest(history_df, closes.BY_SYMBOL, columns))
    )


@pytest.mark.parametrize("few", [True, False], ids=["few series", "many series"])
def test_frequently_polled_series_use_map_side_aggregation(
    spark, frames, folder, monkeypatch, configure, few
):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", ROWS_PER_TASK)
    num_cores = spark.sparkContext.defaultParallelism
    configure("spark.sql.shuffle.partitions", str(3 * num_cores))
    num_wallets = (
        ROWS_PER_TASK * num_cores // 2 if few else ROWS_PER_TASK * num_cores * 2
    )
    rows = [
        snapshot(n / 8, n, wallet=str(i)) for i in range(num_wallets) for n in range(8)
    ]
    frames.deliver(folder, "balances", rows)
    result_df = closes.daily_balances(read_path(spark, folder, "balances"))
    plan = executed_plan(result_df)
    assert "partial_max" in plan.rpartition("Exchange")[2]
    assert ("REPARTITION_BY_NUM" in plan) != few
    assert values(result_df, "balance") == [7] * num_wallets


def write_large_row_group(frames, folder, monkeypatch, rows):
    """Write the history as a single row group that exceeds the sort limit for a scan task."""
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(dealing, "MAX_ROWS_PER_READER", ROWS_PER_TASK)
    frames.deliver(table_path(folder, "balances"), "balances", rows)


@pytest.mark.parametrize("name", QUERIES_OVER_ONE_ROW_GROUP)
def test_large_row_group_is_repartitioned_before_sort(
    spark, frames, folder, monkeypatch, name
):
    num_tasks = spark.sparkContext.defaultParallelism + 4
    polls = [(0, 1), (0.25, 2), (0.5, 3), (7, 4), (7.5, 5)]
    num_wallets = num_tasks * ROWS_PER_TASK // len(polls)
    rows = [
        snapshot(*poll, wallet=str(i)) for i in range(num_wallets) for poll in polls
    ]
    write_large_row_group(frames, folder, monkeypatch, rows)
    result_df = QUERIES[name](spark, folder)
    assert "Sort" not in executed_plan(result_df).partition("Exchange")[2]
    assert result_df.rdd.getNumPartitions() == num_tasks
    monkeypatch.undo()
    expected = records(QUERIES[name](spark, folder))
    assert len(expected) >= num_wallets
    assert_same(records(result_df), expected)


def test_large_row_group_is_repartitioned_for_short_history(
    spark, frames, folder, monkeypatch
):
    rows = [
        snapshot(n, n, wallet=str(i)) for i in range(ROWS_PER_TASK) for n in range(2)
    ]
    write_large_row_group(frames, folder, monkeypatch, rows)
    result_df = QUERIES["weekly_balances"](spark, folder)
    assert "Sort" not in executed_plan(result_df).partition("Exchange")[2]
    assert values(result_df, "balance") == [1] * ROWS_PER_TASK


@pytest.mark.parametrize(
    "columns", [["balance"], ["balance", "token_address", "queried_at"]]
)
def test_skewed_series_in_large_row_group_is_aggregated_in_bounded_partitions(
    spark, frames, folder, monkeypatch, columns
):
    skewed = [
        snapshot(n // 2, n, id=n, wallet=wallet)
        for wallet in (ALICE, None)
        for n in range(200)
    ]
    invalid = [
        snapshot(160, id=None),
        snapshot(0, queried_at=None),
        snapshot(0, symbol=None),
    ]
    rows = [*skewed, *invalid, skewed[-1], snapshot(0, wallet=BOB)]
    write_large_row_group(frames, folder, monkeypatch, rows)
    monkeypatch.setattr(dealing, "newest", newest_spy := Mock(wraps=newest))
    history_df = read_input(spark, folder, "balances")
    result_df = dealing.latest_by_wallet(history_df, closes.BY_SYMBOL, columns)
    for call in newest_spy.call_args_list:
        partition_sizes_df = call.args[0].groupBy(F.spark_partition_id()).count()
        assert max(values(partition_sizes_df, "count")) <= 3 * ROWS_PER_TASK
    assert_same(
        records(result_df), records(newest(history_df, closes.BY_SYMBOL, columns))
    )


def test_published_closes_have_one_bucket_per_task_and_avoid_shuffle(
    spark, folder, tasks
):
    report_set = ReportSet(spark, f"{folder}/reports")
    report_set.publish(read_input(spark, folder, "balances"))
    report_df = reports.daily_report(report_set.read(CLOSES))
    assert "Exchange" not in executed_plan(report_df)
    assert report_df.rdd.getNumPartitions() == tasks


def test_weekly_close_is_flagged_per_wallet_and_symbol(frames):
    keys = [(ALICE, None), (ALICE, "A"), (ALICE, "B"), (BOB, None)]
    rows = [
        snapshot(n, n, wallet=wallet, symbol=symbol)
        for wallet, symbol in keys
        for n in (0, 1)
    ]
    result_df = closes.daily_and_weekly_closes(frames.snapshots(rows), ["balance"])
    assert (
        values(result_df, "balance", "close_week") == [(0, False)] * 4 + [(1, True)] * 4
    )
