"""Tests for how streaming jobs revise or retract results when late data arrives."""

import signal
from decimal import Decimal
from unittest.mock import Mock

import pytest

from tests.compare import executed_plan, only, values
from tests.faults import stopped_before_commit
from tests.rows import ALICE, BOB, TICK, batch, rpc_call, day, poll, series, snapshot
from tidemark.functions.periods import DAY, EPOCH, HOUR, MINUTE
from tidemark.schedule import SECOND
from tidemark.sources.inputs import stream_path
from tidemark.streaming.closes import WindowedCloses, SettledCloses, WatermarkedCloses
from tidemark.streaming.ingest import IngestionJob
from tidemark.streaming.monitoring import FeedSessions
from tidemark.streaming.reports import MoveAlerts, WeeklyReport


@pytest.fixture
def feed(spark, frames, tmp_path):
    """Provide a helper that writes input rows, runs a streaming job and returns its result."""
    input_path = str(tmp_path / "inbox")

    def write_and_run(job, table, rows, trigger_interval=None):
        frames.deliver(input_path, table, rows)
        return job.run(stream_path(spark, input_path, table), trigger_interval)

    return write_and_run


def test_poll_is_stored_when_complete_and_updated_by_late_responses(
    spark, frames, folder, feed
):
    job = IngestionJob(spark, folder, frames.watchlist(ALICE))

    assert feed(job, "rpc_calls", [rpc_call("balanceOf", 1500, attempt=2)]).isEmpty()
    assert values(job.lost_polls.read(), "reason") == ["no_symbol"]
    assert only(job.runs.read())["failed_pairs"] == 1

    assert only(feed(job, "rpc_calls", [rpc_call("symbol", "GLD")]))["balance"] == 15
    assert job.lost_polls.read().isEmpty()
    assert only(job.runs.read())["failed_pairs"] == 0

    assert only(feed(job, "rpc_calls", [rpc_call("decimals", 3)]))[
        "balance"
    ] == Decimal("1.5")
    assert feed(job, "rpc_calls", [rpc_call("balanceOf", 2**255)]).isEmpty()
    assert values(job.lost_polls.read(), "reason") == ["too_large"]


def test_late_close_retracts_one_alert_and_emits_another(spark, folder, feed):
    job = MoveAlerts(spark, folder)
    initial_df = feed(job, "balances", series(100, 200, 200, 200, 400))
    assert values(initial_df, "day") == [day(1), day(4)]
    assert values(feed(job, "balances", [snapshot(1.5, 100)]), "day") == [
        day(2),
        day(4),
    ]


def test_late_snapshot_merges_two_sessions(spark, folder, feed):
    job = FeedSessions(spark, folder, 12 * HOUR)
    rows = [snapshot(0), snapshot(2), snapshot(day(3) + TICK)]
    assert values(feed(job, "balances", rows), "records") == [1, 1, 1]
    merged_df = feed(job, "balances", [snapshot(1)])
    assert values(merged_df, "last_query", "records") == [
        (day(2), 3),
        (day(3) + TICK, 1),
    ]


def test_weekly_report_drops_rows_outside_retained_weeks(spark, frames, folder, feed):
    job = WeeklyReport(spark, folder)
    history = [snapshot(0, 1, symbol="OLD"), snapshot(7, 2), snapshot(0, 3, wallet=BOB)]
    job.seed(frames.snapshots(history))
    report_df = feed(job, "snapshot_batches", [batch(1, [snapshot(14, 5)])])
    assert values(report_df, "wallet", "symbol", "change") == [
        (ALICE, "GLD", 3),
        (BOB, "GLD", 0),
    ]


def test_closes_are_finalized_after_allowed_lateness(spark, folder, feed):
    job = SettledCloses(spark, folder, lateness=HOUR)
    on_time_batch = batch(1, [snapshot(0.1, 1)], received_at=day(1) + HOUR)
    late_batch = batch(2, [snapshot(0.2, 2)], received_at=day(1) + HOUR + TICK)
    close = only(feed(job, "snapshot_batches", [late_batch, on_time_batch, late_batch]))
    assert (close["balance"], close["accepted"], close["too_late"]) == (1, 1, 1)
    assert values(job.too_late.read(), "source_id", "balance") == [(2, 2)]


def test_watermark_finalizes_only_expired_windows(spark, folder, feed):
    job = WatermarkedCloses(spark, folder, delay=DAY)
    feed(job, "balances", [snapshot(0.1, 1), snapshot(4, 9, wallet=BOB)])
    closes_df = feed(job, "balances", [snapshot(0.2, 2)])
    alice_df = closes_df.filter(closes_df.wallet == ALICE)
    assert values(alice_df, "grain", "bucket", "balance") == [
        ("day", day(0), 1),
        ("week", day(0), 2),
    ]
    assert values(job.too_late.read(), "grain", "queried_at", "balance") == [
        ("day", day(0.2), 2)
    ]


@pytest.mark.parametrize("kind", [WindowedCloses, WatermarkedCloses])
def test_state_is_evicted_as_windows_expire(spark, folder, feed, kind):
    def get_state_row_count():
        return values(job.progress.read(), "batch_id", "state_rows")[-1][1]

    job = kind(spark, folder, delay=DAY)
    feed(job, "balances", [snapshot(0.5, 1, wallet=str(i)) for i in range(50)])
    assert get_state_row_count() == 100
    feed(job, "balances", [snapshot(2)])
    assert get_state_row_count() == 52 == job.open.read().count()
    feed(job, "balances", [snapshot(8)])
    assert get_state_row_count() == 2 == job.open.read().count()

    newer_rows = [snapshot(0.6, 3, wallet="2"), snapshot(0.7, 4, wallet="2")]
    closes_df = feed(job, "balances", [snapshot(0.4, 2, wallet="1"), *newer_rows])
    assert get_state_row_count() == 2 and closes_df.count() == 104
    revised = values(closes_df.filter("balance != 1"), "grain", "wallet", "balance")
    if kind is WindowedCloses:
        assert revised == [("day", "2", 4), ("week", "2", 4)]
    else:
        assert not revised and values(job.too_late.read(), "balance") == [
            2,
            2,
            3,
            3,
            4,
            4,
        ]


@pytest.mark.parametrize("kind", [WindowedCloses, WatermarkedCloses])
def test_expired_windows_for_new_dates_are_written_without_shuffle(
    spark, folder, feed, kind
):
    job = kind(spark, folder, delay=DAY)
    job.shut.replace = Mock(wraps=job.shut.replace)
    feed(job, "balances", [snapshot(0.1, 1), snapshot(0.2, 2), snapshot(9, 3)])
    assert values(job.shut.read(), "grain", "balance") == [("day", 2), ("week", 2)]
    assert "Exchange" not in executed_plan(job.shut.replace.call_args.args[0])


def test_includes_snapshots_before_initial_watermark(spark, folder, feed):
    rows = [
        snapshot(EPOCH - 30 * DAY, 1),
        snapshot(EPOCH - TICK, 2),
        snapshot(EPOCH, 3),
    ]
    closes_df = feed(WindowedCloses(spark, folder), "balances", rows)
    assert values(closes_df, "grain", "balance") == [
        *(("day", balance) for balance in (1, 2, 3)),
        *(("week", balance) for balance in (1, 3)),
    ]


@pytest.mark.parametrize("commit", [1, 2])
def test_failure_during_window_expiry_does_not_duplicate_closes(
    spark, folder, feed, commit
):
    feed(WindowedCloses(spark, folder, delay=DAY), "balances", [snapshot(0.1, 1)])
    with stopped_before_commit(commit):
        feed(
            WindowedCloses(spark, folder, delay=DAY),
            "balances",
            [snapshot(0.2, 2), snapshot(3, 3)],
        )
    job = WindowedCloses(spark, folder, delay=DAY)
    assert values(job.result(), "balance") == [1, 1]
    assert values(feed(job, "balances", []), "grain", "balance") == [
        ("day", 2),
        ("day", 3),
        ("week", 3),
    ]


@pytest.mark.parametrize("files_per_batch", [1, 10_000])
def test_backlog_is_not_treated_as_late_data(
    spark, frames, folder, tmp_path, files_per_batch
):
    input_path = str(tmp_path / "inbox")
    for day_offset in (40, 20, 0):
        frames.deliver(input_path, "balances", [snapshot(day_offset)])
    job = WatermarkedCloses(spark, folder, delay=HOUR)
    closes_df = job.run(stream_path(spark, input_path, "balances", files_per_batch))
    assert values(closes_df, "bucket") == list(map(day, (0, 0, 14, 20, 35, 40)))
    assert job.too_late.read().isEmpty()


def test_run_counts_are_updated_incrementally_from_changed_pairs(
    spark, frames, folder, feed
):
    job = IngestionJob(spark, folder, frames.watchlist(ALICE, BOB))
    metric_columns = ("succeeded", "attempted_pairs", "failed_pairs")
    stored = only(feed(job, "rpc_calls", poll()))
    assert values(job.runs.read(), *metric_columns) == [(False, 1, 0)]

    repeated_calls = poll() + poll(
        symbol=None, wallet=ALICE.upper(), queried_at=day(0.01)
    )
    assert (
        only(feed(job, "rpc_calls", repeated_calls + poll(symbol=None, wallet=BOB)))
        == stored
    )
    assert values(job.runs.read(), *metric_columns, "last_run_at") == [
        (True, 2, 1, day(0.01))
    ]


def test_graceful_shutdown_completes_current_batch(spark, folder, feed):
    class InterruptedJob(FeedSessions):
        def apply(self, batch_df, batch_id):
            signal.raise_signal(signal.SIGTERM)
            super().apply(batch_df, batch_id)

    sessions_df = feed(
        InterruptedJob(spark, folder, HOUR),
        "balances",
        [snapshot(0)],
        trigger_interval=SECOND,
    )
    assert only(sessions_df)["records"] == 1
    assert not spark.streams.active


def test_trigger_interval_must_be_clock_aligned(spark, folder, feed):
    with pytest.raises(ValueError, match="interval must be"):
        feed(MoveAlerts(spark, folder), "balances", [], trigger_interval=7 * MINUTE)
