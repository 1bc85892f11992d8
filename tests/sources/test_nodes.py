import json
import threading
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from tests.rows import ALICE, GOLD, NODE
from tidemark.sources import nodes

TARGET = {"wallet": ALICE, "token_address": GOLD}


@pytest.fixture
def clock(monkeypatch):
    """Install a fake clock that advances only when seconds are appended to the returned list."""
    elapsed = []
    fake_time = SimpleNamespace(monotonic=lambda: sum(elapsed), sleep=elapsed.append)
    monkeypatch.setattr(nodes, "time", fake_time)
    return elapsed


def poller(should_fail):
    def transport(node, call, timeout):
        if should_fail(node, call, timeout):
            raise TimeoutError("no answer")
        return "0x"

    return nodes.Poller(transport, ["a", "b"], nodes.RetryPolicy())


def attempts(rows):
    return [
        (row["method"], row["attempt"], row.get("endpoint"), "error" in row)
        for row in rows
    ]


def test_poller_fails_over_and_stays_on_healthy_node(clock):
    rpc_poller = poller(lambda node, *_: node == "a")
    assert attempts(rpc_poller.poll(TARGET)) == [
        ("balanceOf", 1, "a", True),
        ("balanceOf", 2, "b", False),
        ("decimals", 1, "b", False),
        ("symbol", 1, "b", False),
    ]
    assert {row["endpoint"] for row in rpc_poller.poll(TARGET)} == {"b"}


def test_call_is_attempted_three_times_with_backoff(clock):
    rows = list(poller(lambda *_: True).poll(TARGET))
    assert attempts(rows) == [
        ("balanceOf", n, node, True) for n, node in enumerate("aba", 1)
    ]
    assert (clock, rows[0]["error"]) == ([0.5, 1.0], "TimeoutError: no answer")


def test_symbol_is_requested_even_if_decimals_call_fails(clock):
    rows = poller(lambda _, call, __: call.method == "decimals").poll(TARGET)
    assert attempts(rows)[-1] == ("symbol", 1, "b", False)


def test_calls_for_same_target_share_deadline(clock):
    timeouts = []

    def simulate_slow_call(_node, _call, timeout):
        timeouts.append(timeout)
        clock.append(min(6, timeout))
        return timeout < 6

    rows = list(poller(simulate_slow_call).poll(TARGET))
    assert timeouts == [10, 4]
    assert attempts(rows)[2:] == [
        ("decimals", 2, None, True),
        ("symbol", 1, None, True),
    ]


def test_response_after_deadline_counts_as_failure(clock):
    first_attempt, *_ = poller(lambda *_: clock.append(11)).poll(TARGET)
    assert (first_attempt["error"], first_attempt.get("result_hex")) == (
        "deadline exceeded",
        None,
    )


def test_hanging_call_times_out_at_deadline():
    released = threading.Event()
    rpc_poller = nodes.Poller(
        lambda *_: released.wait(60), ["a"], nodes.RetryPolicy(deadline=0.2)
    )
    first_attempt, *_ = rpc_poller.poll(TARGET)
    released.set()
    assert first_attempt["error"] == "deadline exceeded"
    assert 150 < first_attempt["latency_ms"] < 10_000


def test_targets_within_task_are_polled_concurrently():
    barrier = threading.Barrier(4, timeout=5)
    rpc_poller = nodes.Poller(lambda *_: barrier.wait(), ["a"], nodes.RetryPolicy())
    rows = nodes.poll_concurrently([TARGET] * 8, rpc_poller, threads=4)
    assert len(rows) == 24 and not any("error" in row for row in rows)


def test_concurrent_polling_reuses_threads():
    used_threads = set()
    rpc_poller = poller(lambda *_: used_threads.add(threading.current_thread()))
    targets = [TARGET | {"wallet": str(number)} for number in range(200)]
    rows = nodes.poll_concurrently(targets, rpc_poller, threads=4)
    assert [row["wallet"] for row in rows] == [
        str(number // 3) for number in range(600)
    ]
    assert len(used_threads) <= 4


def test_hanging_call_does_not_block_queued_targets_and_late_response_is_ignored():
    released = threading.Event()

    def transport(_node, call, _timeout):
        return released.wait(60) if call.target["wallet"] == "stuck" else released.set()

    rpc_poller = nodes.Poller(transport, ["a", "b"], nodes.RetryPolicy(deadline=0.5))
    rows = nodes.poll_concurrently(
        [TARGET | {"wallet": "stuck"}, TARGET], rpc_poller, threads=1
    )
    assert attempts(rows) == [
        ("balanceOf", 1, "a", True),
        ("balanceOf", 2, None, True),
        *((method, 1, "b", False) for method in nodes.SELECTORS),
    ]


def test_json_rpc_transport_reuses_connection_for_eth_calls(monkeypatch):
    def make_response(status, content):
        return Mock(
            status=status, **{"read.return_value": json.dumps(content).encode()}
        )

    connect = Mock()
    connect.return_value.getresponse.side_effect = [
        make_response(200, {"result": "0x2a"}),
        make_response(200, {"error": {"message": "reverted"}}),
        ConnectionResetError(),
        make_response(429, "slow down"),
    ]
    monkeypatch.setitem(nodes.CONNECTION_TYPES, "https", connect)
    call = nodes.ContractCall("balanceOf", TARGET)

    assert nodes.json_rpc_transport(f"{NODE}/v1?chain=1", call, 3) == "0x2a"
    method, path, body, _ = connect.return_value.request.call_args.args
    assert (method, path, connect.return_value.timeout) == ("POST", "/v1?chain=1", 3)
    calldata = f"0x70a08231{'0' * 24}{ALICE[2:]}"
    assert json.loads(body)["params"] == [{"to": GOLD, "data": calldata}, "latest"]
    for expected_error, connection_count in (("reverted", 1), ("status 429", 2)):
        with pytest.raises(ConnectionError, match=expected_error):
            nodes.json_rpc_transport(f"{NODE}/v1?chain=1", call, 3)
        assert connect.call_count == connection_count
    with pytest.raises(ValueError, match="only http"):
        nodes.json_rpc_transport("file:///anything", call, 3)
