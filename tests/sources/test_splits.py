"""Tests for input split sizing when reading the balance history."""

import pytest
from pyspark.sql import functions as F

from tests.compare import values
from tests.rows import ALICE, GOLD, NODE, snapshot
from tidemark.plans.catalogue import QUERIES
from tidemark.sources import inputs
from tidemark.sources.splits import SPLIT_SIZE_CONF
from tidemark.streaming.base import start_query

FILES = 8
AGGREGATING_QUERIES = [
    "daily_balances",
    "weekly_balances",
    "daily_report",
    "daily_report_display",
    "daily_yield",
    "weekly_report",
    "weekly_report_display",
    "weekly_yield",
    "stream_weekly_report",
    "latest_balances",
]


@pytest.fixture
def history(frames, tmp_path, configure):
    """Write single-row files that each count as 32 MB during split planning."""
    configure("spark.sql.files.openCostInBytes", str(32 * 2**20))
    configure("spark.sql.files.minPartitionNum", "1")
    path = str(tmp_path / "history")
    for i in range(FILES):
        frames.deliver(path, "balances", [snapshot(i)])
    return path


def rows_per_task(df):
    tasks_df = df.select(F.spark_partition_id().alias("task"))
    return values(tasks_df.groupBy("task").count(), "count")


def test_streaming_backlog_uses_bounded_splits(spark, history, folder):
    row_counts = []
    df = inputs.stream_path(spark, history, "balances").rows(whole_backlog=True)
    query = start_query(
        df, lambda batch, _: row_counts.extend(rows_per_task(batch)), folder, None
    )
    query.awaitTermination()
    assert row_counts == [2] * (FILES // 2)
    assert df.sparkSession is spark and spark.conf.get(SPLIT_SIZE_CONF, None) is None


def test_batch_read_uses_bounded_splits_without_modifying_session(spark, history):
    df = inputs.read_path(spark, history, "balances")
    assert rows_per_task(df) == [1] * FILES
    assert rows_per_task(spark.read.parquet(history)) == [4, 4]
    assert df.sparkSession is spark and spark.conf.get(SPLIT_SIZE_CONF, None) is None
    assert not spark.catalog.listTables("global_temp", "splits_*")


def test_rereading_history_preserves_cache(spark, history):
    df = inputs.read_path(spark, history, "balances").cache()
    assert inputs.read_path(spark, history, "balances").count() == FILES
    assert df.storageLevel.useMemory
    df.unpersist()


def assert_bounded_input_splits(query, frames, folder, configure):
    """Run a query over 13 files with a high open cost and assert a stage has one task per file."""
    configure("spark.sql.files.openCostInBytes", str(32 * 2**20))
    configure("spark.sql.files.minPartitionNum", "1")
    files = [
        *(("balances", [snapshot(i)]) for i in range(13)),
        ("snapshot_batches", []),
        ("watch_wallets", [(1, ALICE)]),
        ("watch_tokens", [(1, "Gold", GOLD, 2)]),
        ("rpc_endpoints", [(1, NODE)]),
    ]
    for table_name, rows in files:
        frames.deliver(inputs.table_path(folder, table_name), table_name, rows)
    sc = frames.spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", folder)
    try:
        assert query(frames.spark, folder).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(folder))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert 13 in {stage.numTasks for stage in stages if stage}


@pytest.mark.parametrize("name", AGGREGATING_QUERIES)
def test_aggregation_uses_bounded_splits(frames, folder, configure, name):
    assert_bounded_input_splits(QUERIES[name], frames, folder, configure)
