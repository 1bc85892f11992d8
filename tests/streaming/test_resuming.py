"""Tests that streaming results do not depend on input batching or interruptions."""

import shutil
from pathlib import Path

import pytest

from tests.compare import assert_same, records, run_sql
from tests.faults import losing_cached_data, stopped_after_batch, stopped_before_commit
from tidemark.plans import ingestion_sql, streams_sql
from tidemark.plans.catalogue import QUERIES
from tidemark.sources.inputs import table_path
from tidemark.sources.tables import Table
from tidemark.streaming.base import merge_once

# Job name -> (source table, commits per micro-batch).
JOBS = {
    "stream_latest_balances": ("balances", 1),
    "stream_dashboard": ("balances", 1),
    "stream_token_holdings": ("balances", 1),
    "stream_closes": ("balances", 2),
    "stream_move_alerts": ("balances", 2),
    "stream_feed_sessions": ("balances", 1),
    "stream_weekly_report": ("snapshot_batches", 1),
    "stream_final_closes": ("snapshot_batches", 3),
    "stream_endpoint_errors": ("rpc_calls", 2),
    "ingest_daemon": ("rpc_calls", 4),
}


@pytest.mark.parametrize("name", JOBS)
def test_result_is_correct_after_late_data_and_replay(
    spark, awkward_dir, tmp_path, folder, name
):
    table, commits_per_batch = JOBS[name]
    _, late_file = Path(table_path(awkward_dir, table)).glob("*.parquet")
    data_dir = str(tmp_path / "data")
    shutil.copytree(
        awkward_dir, data_dir, ignore=shutil.ignore_patterns(late_file.name)
    )

    def run_stream():
        return QUERIES[name](spark, data_dir, output=folder)

    run_stream()
    shutil.copy(late_file, table_path(data_dir, table))
    with losing_cached_data(spark), stopped_before_commit(commits_per_batch):
        run_stream()
    with losing_cached_data(spark), stopped_after_batch():
        run_stream()

    reference_sql = getattr(streams_sql, name.upper(), ingestion_sql.INGESTED_SNAPSHOTS)
    assert_same(records(run_stream().drop("id")), run_sql(reference_sql, awkward_dir))


def test_merge_once_rejects_reset_batch_id(spark, frames, folder):
    table = Table(spark, folder, "n int")
    df = frames.of("n int", [(1,)])
    merge_once(table, df, lambda combined_df: combined_df, batch_id=5)
    with pytest.raises(RuntimeError, match="ahead of the stream"):
        merge_once(table, df, lambda combined_df: combined_df, batch_id=0)
