from decimal import Decimal

import pytest

from tests.compare import values
from tests.faults import stopped_before_commit
from tests.rows import ALICE, BOB, batch, day, poll, series, snapshot
from tidemark.jobs.runs import RunLog, RunState
from tidemark.jobs.upserts import CurrentBalances, DailyCloses
from tidemark.operators.polls import poll_successes


def test_upsert_never_overwrites_with_older_snapshot(spark, frames, folder):
    existing = [snapshot(1, 1, symbol=symbol) for symbol in ("older", "same time")]
    incoming = [snapshot(0, 2, symbol="older"), snapshot(1, 2, symbol="same time")]
    batches = frames.batches([batch(1, [*incoming, snapshot(0, 2, symbol="new")])])
    CurrentBalances(spark, folder).build(frames.snapshots(existing))

    with stopped_before_commit(1):
        CurrentBalances(spark, folder).apply(batches)
    assert values(CurrentBalances(spark, folder).read(), "balance") == [1, 1]

    first, second = (CurrentBalances(spark, folder).apply(batches) for _ in range(2))
    assert values(first, "symbol", "balance", "action") == [
        ("new", 2, "inserted"),
        ("older", 1, "kept"),
        ("same time", 2, "updated"),
    ]
    assert values(second, "balance", "action") == [
        (1, "kept"),
        (2, "kept"),
        (2, "kept"),
    ]


def test_daily_close_merge_rewrites_only_affected_partitions(spark, frames, folder):
    table = DailyCloses(spark, folder)
    table.build(frames.snapshots(series(1, 2, 3)))
    files_before = set(table.read().inputFiles())

    merged = table.apply(frames.batches([batch(1, [snapshot(1.5, "2.5")])]))

    assert values(merged, "old_balance", "balance", "action") == [
        (1, 1, "kept"),
        (2, Decimal("2.5"), "updated"),
        (3, 3, "kept"),
    ]
    assert len(files_before & set(table.read().inputFiles())) == 2


def test_run_log_upserts_one_row_per_run(spark, frames, folder):
    watchlist = frames.watchlist(ALICE, BOB)
    for calls in (poll(run_at=day(-1)) + poll(), poll() + poll(wallet=BOB)):
        RunLog(spark, folder).record(poll_successes(frames.calls(calls)), watchlist)
    log = RunLog(spark, folder).read()
    assert values(log, "run_at", "succeeded") == [(day(-1), False), (day(0), True)]


@pytest.mark.parametrize(
    ("runs", "final"),
    [
        ([(1, day(0), None, False)], (day(5), True)),
        ([(1, day(0), day(1), False)], (day(1), False)),
    ],
    ids=["unfinished run", "older failed run"],
)
def test_run_state_is_backfilled_only_once(spark, frames, folder, runs, final):
    state = RunState(spark, folder)
    state.create()
    state.backfill(frames.snapshots([]))
    assert values(state.read(), "last_run_at", "succeeded") == [(None, False)]

    for latest_day in (5, 9):
        state.create()
        state.backfill(frames.snapshots([snapshot(latest_day)]))
        state.record(frames.of("poll_runs", runs))
        assert values(state.read(), "last_run_at", "succeeded") == [final]
