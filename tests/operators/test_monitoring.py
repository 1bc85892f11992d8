from datetime import UTC, datetime

import pytest

from tests.compare import only, values
from tests.rows import (
    ALICE,
    BOB,
    CAROL,
    MONDAY,
    NODE,
    OTHER_NODE,
    TICK,
    rpc_call,
    day,
    poll,
    snapshot,
)
from tidemark.functions.periods import HOUR, MINUTE
from tidemark.operators import endpoints, feed, health
from tidemark.operators.polls import poll_successes
from tidemark.schedule import Schedule

EVERY_FIVE_MINUTES = Schedule(5 * MINUTE)


def minute(offset):
    return MONDAY + offset * MINUTE


def find_missed_slots(
    frames, poll_times, now, schedule=EVERY_FIVE_MINUTES, start=MONDAY
):
    snapshots = frames.snapshots(map(snapshot, poll_times))
    watchlist = frames.watchlist(ALICE, BOB)
    return values(
        feed.missed_polls(snapshots, watchlist, schedule, start, now), "slot_at"
    )


def test_run_succeeds_if_every_target_is_attempted(frames):
    calls = (
        poll()
        + poll(wallet=BOB, symbol=None)
        + poll(wallet=CAROL)
        + poll(run_at=day(1))
    )
    log = feed.run_log(
        poll_successes(frames.calls(calls)), frames.watchlist(ALICE, BOB)
    )
    assert values(log, "run_at", "succeeded", "attempted_pairs", "failed_pairs") == [
        (day(0), True, 2, 1),
        (day(1), False, 1, 0),
    ]


def test_feed_is_degraded_only_after_twice_the_poll_interval(frames):
    calls = frames.calls(poll() + poll(wallet=BOB, queried_at=MONDAY - TICK))
    watchlist = frames.watchlist(ALICE, BOB, CAROL)
    result = feed.feed_freshness(
        poll_successes(calls), watchlist, minute(10), EVERY_FIVE_MINUTES
    )
    assert values(result, "wallet", "last_poll_ok", "status") == [
        (ALICE, True, "ok"),
        (BOB, True, "degraded"),
        (CAROL, None, "ok"),
    ]


def test_slot_is_missed_only_after_grace_period(frames):
    assert find_missed_slots(frames, [minute(0)], now=minute(7)) == []
    assert find_missed_slots(frames, [minute(0)], now=minute(7) + TICK) == [minute(5)]


def test_reports_every_missed_slot_in_long_gaps(frames):
    polled = {-40, 0, 63, 64, 300, 511, 9000}
    result = find_missed_slots(
        frames, [minute(5 * slot + 1) for slot in polled], now=minute(5 * 700)
    )
    assert result == [minute(5 * slot) for slot in range(700) if slot not in polled]


def test_slots_follow_local_time_across_dst_change(frames):
    def october(day_of_month, hour):
        return datetime(2025, 10, day_of_month, hour, tzinfo=UTC)

    schedule = Schedule(12 * HOUR, "Europe/Lisbon")
    poll_times = [october(25, 10), october(26, 11)]
    result = find_missed_slots(
        frames, poll_times, october(26, 13), schedule, start=october(1, 0)
    )
    assert result == [october(25, 11), october(26, 12)]


def test_detects_outages_across_partitions(frames, many_partitions):
    failures = [True] * 300 + [False, True, True, False] + [True] * 3
    calls = [
        rpc_call(
            "symbol",
            None if failed else "GLD",
            called_at=minute(n),
            wallet=(ALICE, BOB)[n % 2],
        )
        for n, failed in enumerate(failures)
    ]
    result = endpoints.endpoint_outages(frames.calls(calls + calls[:9]))
    assert values(result, "started_at", "recovered_at", "failed_calls", "wallets") == [
        (minute(0), minute(300), 300, 2),
        (minute(304), None, 3, 2),
    ]


@pytest.mark.parametrize(
    ("failing", "runs", "now", "statuses"),
    [
        ([], [], 99, ("ok", "ok", "ok")),
        ([NODE], [(0, 1, True)], 7, ("degraded", "degraded", "ok")),
        ([NODE, OTHER_NODE], [(0, 1, False)], 2, ("error", "error", "degraded")),
        ([], [(0, 1, True)], 8, ("degraded", "ok", "degraded")),
        ([], [(0, 1, True), (5, None, False)], 8, ("ok", "ok", "ok")),
        ([], [(0, 1, True), (10, None, False)], 12, ("degraded", "ok", "degraded")),
    ],
    ids=[
        "starting",
        "node down",
        "all down",
        "run skipped",
        "run under way",
        "run overdue",
    ],
)
def test_health_is_worst_of_rpc_and_daemon_status(frames, failing, runs, now, statuses):
    calls = frames.calls(rpc_call("symbol", None, endpoint=node) for node in failing)
    run_rows = [
        (n, minute(start), end and minute(end), ok)
        for n, (start, end, ok) in enumerate(runs)
    ]
    nodes = frames.endpoints(NODE, OTHER_NODE)
    row = only(
        health.health_check(
            calls,
            nodes,
            frames.of("poll_runs", run_rows),
            minute(now),
            EVERY_FIVE_MINUTES,
        )
    )
    assert (row["status"], row["rpc_status"], row["daemon_status"]) == statuses


def test_dashboard_falls_back_to_latest_snapshot_without_finished_run(frames):
    runs = frames.of("poll_runs", [(1, day(9), None, False)])

    def get_summary(rows):
        summary = health.dashboard_summary(
            frames.snapshots(rows), runs, day(9), EVERY_FIVE_MINUTES
        )
        return list(only(summary).values())

    assert get_summary([snapshot(0), snapshot(1, wallet=BOB)]) == [
        "ok",
        day(1),
        True,
        2,
        1,
    ]
    assert get_summary([]) == ["ok", None, None, 0, 0]
