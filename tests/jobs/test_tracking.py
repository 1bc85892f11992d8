import threading
import time
from dataclasses import replace
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.compare import only, values
from tests.faults import stopped_before_commit
from tests.rows import ALICE, BOB, GOLD, NODE, OTHER_NODE, day, encoded
from tidemark.functions.periods import HOUR
from tidemark.jobs import polling
from tidemark.jobs.runs import PollRunRecords
from tidemark.jobs.tracking import Tracker
from tidemark.plans import monitoring, reports
from tidemark.schedule import SECOND, Schedule
from tidemark.sources.inputs import read_input, table_path
from tidemark.sources.nodes import RetryPolicy
from tidemark.sources.store import BalanceStore
from tidemark.streaming.polling import PollingService

NO_BACKOFF = RetryPolicy(waits=(0, 0, 0))
RUN_AT = day(-400)


@pytest.fixture
def transport():
    """A fake RPC transport that fails for the first node and for any wallet except ``ALICE``."""
    responses = {
        "balanceOf": encoded(1500),
        "decimals": encoded(3),
        "symbol": encoded("GLD"),
    }

    def handle_call(node, call, _seconds_left):
        if node == NODE or call.target["wallet"] != ALICE:
            raise ConnectionError("no answer")
        return responses[call.method]

    return handle_call


@pytest.fixture
def tracker(spark, frames, folder, transport):
    tables = {
        "watch_wallets": [(1, ALICE), (2, BOB)],
        "watch_tokens": [(1, "Gold", GOLD, 0)],
        "rpc_endpoints": [(1, NODE), (2, OTHER_NODE)],
    }
    for name, rows in tables.items():
        frames.deliver(table_path(folder, name), name, rows)
    return Tracker(spark, folder, transport, connections=2, policy=NO_BACKOFF)


def test_failing_target_does_not_block_other_targets(spark, frames, folder, transport):
    targets = frames.watchlist(ALICE, BOB).targets()
    nodes = frames.endpoints("not a url", NODE, OTHER_NODE, NODE)
    for _ in range(2):
        log = polling.CallLog(spark, folder)
        calls = polling.poll_balances(
            targets, nodes, transport, log, RUN_AT, 1, NO_BACKOFF
        )

    results = polling.call_results(calls)
    assert values(results, "wallet", "method", "succeeded", "reply") == [
        (ALICE, "balanceOf", True, "1500"),
        (ALICE, "decimals", True, "3"),
        (ALICE, "symbol", True, "GLD"),
        (BOB, "balanceOf", False, None),
    ]
    assert len(set(values(log.read(), "call_id"))) == sum(values(results, "attempts"))


def test_polling_requires_valid_node(spark, frames, folder, transport):
    targets = frames.watchlist(ALICE).targets()
    log = polling.CallLog(spark, folder)
    with pytest.raises(ValueError, match="valid node"):
        polling.poll_balances(
            targets, frames.endpoints(None, "https://"), transport, log, RUN_AT
        )


def test_failed_run_is_recorded_and_completes_on_retry(spark, folder, tracker):
    with stopped_before_commit(4):
        tracker.run(RUN_AT)
    assert values(read_input(spark, folder, "poll_runs"), "succeeded") == [False]

    tracker.run(RUN_AT)
    tracker.run(RUN_AT)

    assert only(read_input(spark, folder, "balances"))["balance"] == Decimal("1.5")
    assert values(tracker.runs().read(), "stored", "lost") == [(1, 1)]
    assert only(monitoring.last_run(spark, folder))["last_run_ok"]
    assert only(monitoring.run_log(spark, folder))["failed_pairs"] == 1


def hours(*offsets):
    return [RUN_AT + offset * HOUR for offset in offsets]


def make_service(tracker, *clock_hours, **options):
    """Build a service on a 12-hour schedule whose clock steps through ``clock_hours``, then freezes."""
    timestamps = hours(*clock_hours)

    def fake_clock():
        return timestamps.pop(0) if len(timestamps) > 1 else timestamps[0]

    return PollingService(
        replace(tracker, clock=fake_clock), Schedule(12 * HOUR), **options
    )


def process_available(service):
    with service.progress.recording():
        query = service.start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()


def test_failed_run_and_downtime_do_not_affect_later_runs(tracker):
    original_insert = BalanceStore.insert
    service = make_service(tracker, 9, 12.5, 13)

    def fail_first_run(store, rows, **metadata):
        if metadata["last_run"] == hours(9)[0].isoformat():
            raise OSError("the disk is full")
        return original_insert(store, rows, **metadata)

    with patch.object(BalanceStore, "insert", fail_first_run):
        process_available(service)
    with patch.object(
        BalanceStore, "scan", side_effect=AssertionError("the store was read")
    ):
        process_available(make_service(tracker, 37, 48, run_at_start=False))

    assert values(tracker.runs().read(), "run_at", "succeeded", "stored", "lost") == [
        (hours(9)[0], False, None, None),
        *((run_at, True, 1, 1) for run_at in hours(12, 48)),
    ]
    stored = values(tracker.store().read(), "run_at", "queried_at")
    assert [run_at for run_at, _ in stored] == hours(12, 48)
    assert all(abs(queried_at - run_at) < HOUR for run_at, queried_at in stored)
    attempts = service.progress.read().selectExpr("sum(observed.attempts)").first()[0]
    assert attempts == tracker.call_log().read().count()


def test_interrupted_run_resumes_without_repeating_rpc_calls(
    tracker, transport, tmp_path
):
    insert_done = threading.Event()
    original_insert = BalanceStore.insert

    def counting_transport(node, call, seconds_left):
        with Path(tmp_path, "calls").open("a") as calls_file:
            calls_file.write(".")
        return transport(node, call, seconds_left)

    def insert_then_block(store, rows, **metadata):
        original_insert(store, rows, **metadata)
        insert_done.set()
        while query.isActive:
            time.sleep(0.1)
        raise OSError("stopped midway")

    tracker = replace(tracker, transport=counting_transport)
    with patch.object(BalanceStore, "insert", insert_then_block):
        query = make_service(tracker, 12).start()
        assert insert_done.wait(120)
        query.stop()
    process_available(make_service(tracker, 15))

    assert values(tracker.store().read(), "run_at") == hours(12, 15)
    assert (
        values(tracker.runs().read(), "succeeded", "stored", "lost")
        == [(True, 1, 1)] * 2
    )
    assert len(Path(tmp_path, "calls").read_text()) == tracker.call_log().read().count()


def test_polling_service_runs_repeatedly_on_schedule(spark, folder, tracker):
    def count_successful_runs():
        return (
            PollRunRecords(spark, table_path(folder, "poll_runs"))
            .read()
            .filter("succeeded")
            .count()
        )

    deadline = time.monotonic() + 120
    query = PollingService(tracker, Schedule(SECOND)).start()
    try:
        while count_successful_runs() < 2 and time.monotonic() < deadline:
            query.awaitTermination(1)
    finally:
        query.stop()

    assert count_successful_runs() >= 2
    assert only(reports.latest_balances(spark, folder))["wallet"] == ALICE
