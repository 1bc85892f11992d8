"""Call token contracts through RPC nodes, with retries and failover.

Targets are partitioned into small Spark tasks, so a task retry repeats few calls. Each task polls
targets concurrently, with one ``Poller`` per thread. Every attempt becomes a row in the call log.
"""

import copy
import http.client
import json
import math
import threading
import time
from collections import defaultdict, deque
from collections.abc import Callable, Generator, Iterable, Iterator, Mapping, Sequence
from concurrent import futures
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Any, NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.functions.periods import to_utc
from tidemark.sources.schemas import CALL_ATTEMPT
from tidemark.sources.slots import CLOCK_LEAD

# The ERC-20 function selectors.
SELECTORS = {
    "balanceOf": "0x70a08231",
    "decimals": "0x313ce567",
    "symbol": "0x95d89b41",
}
CONNECTIONS_PER_CORE = 8
TARGETS_PER_TASK = 10_000
CONNECTION_TYPES = {
    "http": http.client.HTTPConnection,
    "https": http.client.HTTPSConnection,
}
DEADLINE_EXCEEDED = "deadline exceeded"
# How often a task checks for calls that have exceeded their deadline.
WATCH_SECONDS = 0.02

# Pool of idle keep-alive connections for each node.
_idle_connections: dict[str, list[http.client.HTTPConnection]] = defaultdict(list)


class ContractCall(NamedTuple):
    """A contract method call. ``target`` is the caller's input row, with all its columns."""

    method: str
    target: Mapping[str, Any]

    @property
    def data(self) -> str:
        """ABI-encoded calldata: the selector, plus the 32-byte padded wallet for ``balanceOf``."""
        owner = self.target["wallet"].removeprefix("0x").rjust(64, "0")
        return SELECTORS[self.method] + (owner if self.method == "balanceOf" else "")


# Takes a node URL, the call and a timeout in seconds; returns the hex result or raises.
Transport = Callable[[str, ContractCall, float], str]
# Yields the transport arguments for each attempt and receives the outcome via ``send``.
RequestGenerator = Generator[
    tuple[str, ContractCall, float], dict[str, str] | None, Any
]


@dataclass(frozen=True)
class RetryPolicy:
    """The backoff before each attempt and the timeout shared by a target's calls, in seconds."""

    waits: tuple[float, ...] = (0.0, 0.5, 1.0)
    deadline: float = 10.0


class Poller:
    """Polls targets sequentially, using the same node until an error triggers failover."""

    def __init__(
        self, transport: Transport, nodes: Sequence[str], policy: RetryPolicy
    ) -> None:
        if not nodes:
            raise ValueError("polling needs at least one valid node")
        self._transport = transport
        self._nodes = list(nodes)
        self._policy = policy
        self._failures = 0

    def poll(self, target: Mapping[str, Any]) -> Iterator[dict[str, Any]]:
        """Yield one poll's attempts. Fetch decimals and symbol only if ``balanceOf`` succeeds."""
        attempts: list[dict[str, Any]] = []
        _wait_for_workers([_RequestWorker(self, self.requests(target, attempts))])
        yield from attempts

    def requests(
        self, target: Mapping[str, Any], attempts: list[dict[str, Any]]
    ) -> RequestGenerator:
        """Yield the requests for one poll, recording each with its outcome in ``attempts``."""
        deadline = time.monotonic() + self._policy.deadline
        poll_fields = {
            "run_at": target.get("run_at"),
            "queried_at": _get_run_clock_time(target),
            "wallet": target["wallet"],
            "token_address": target["token_address"],
        }
        if (
            yield from self._call(
                poll_fields, ContractCall("balanceOf", target), deadline, attempts
            )
        ):
            yield from self._call(
                poll_fields, ContractCall("decimals", target), deadline, attempts
            )
            yield from self._call(
                poll_fields, ContractCall("symbol", target), deadline, attempts
            )

    def ask(self, node: str, call: ContractCall, seconds_left: float) -> dict[str, str]:
        """Send one request and return its result or error."""
        try:
            return {"result_hex": str(self._transport(node, call, seconds_left))}
        except BaseException as error:
            # Record any transport exception as a failed attempt; it must not fail the task.
            return {"error": f"{type(error).__name__}: {error}"}

    def _call(
        self,
        poll_fields: dict[str, Any],
        call: ContractCall,
        deadline: float,
        attempts: list,
    ) -> RequestGenerator:
        for attempt, backoff in enumerate(self._policy.waits, start=1):
            attempts.append(
                row := {**poll_fields, "method": call.method, "attempt": attempt}
            )
            seconds_left = deadline - time.monotonic() - backoff
            if seconds_left <= 0:
                row.update(
                    called_at=_get_run_clock_time(call.target), error=DEADLINE_EXCEEDED
                )
                break
            if backoff:
                time.sleep(backoff)
            node = self._nodes[self._failures % len(self._nodes)]
            row["called_at"], start_time = (
                _get_run_clock_time(call.target),
                time.monotonic(),
            )
            outcome = yield node, call, seconds_left
            elapsed = time.monotonic() - start_time
            row.update(
                outcome if elapsed <= seconds_left else {"error": DEADLINE_EXCEEDED}
            )
            row.update(endpoint=node, latency_ms=round(elapsed * 1000))
            if "error" not in row:
                return True
            self._failures += 1
        return False


class _RequestWorker:
    """Executes requests sequentially on a background thread.

    If a call hangs past its deadline, the thread is abandoned and a new one resumes the generator.
    """

    def __init__(self, poller: Poller, requests: RequestGenerator) -> None:
        self.finished: futures.Future[None] = futures.Future()
        self._poller = poller
        self._requests = requests
        self._handover = threading.Lock()
        self._resume(None)

    def cut_off_if_overdue(self) -> None:
        with self._handover:
            if time.monotonic() > self._due:
                self._resume({"error": DEADLINE_EXCEEDED})

    def _resume(self, outcome: dict[str, str] | None) -> None:
        self._due = math.inf
        self._thread = threading.Thread(target=self._work, args=(outcome,), daemon=True)
        self._thread.start()

    def _work(self, outcome: dict[str, str] | None) -> None:
        current_thread = threading.current_thread()
        try:
            while True:
                node, call, seconds_left = self._requests.send(outcome)
                self._due = time.monotonic() + seconds_left
                outcome = self._poller.ask(node, call, seconds_left)
                with self._handover:
                    if self._thread is not current_thread:
                        return
                    self._due = math.inf
        except StopIteration:
            self.finished.set_result(None)
        except Exception as error:
            self.finished.set_exception(error)


def poll_concurrently(
    targets: Sequence[Mapping[str, Any]], poller: Poller, threads: int
) -> list[dict[str, Any]]:
    """Poll up to ``threads`` targets at a time and return the attempts for all targets."""
    if threads < 1:
        raise ValueError(f"threads must be at least 1, not {threads}")
    attempts_by_target: list[list[dict[str, Any]]] = [[] for _ in targets]
    pending = deque(zip(targets, attempts_by_target))

    def generate_requests(worker_poller: Poller) -> RequestGenerator:
        while True:
            try:
                target, attempts = pending.popleft()
            except IndexError:
                return
            yield from worker_poller.requests(target, attempts)

    pollers = (copy.copy(poller) for _ in range(min(threads, len(targets))))
    _wait_for_workers([_RequestWorker(p, generate_requests(p)) for p in pollers])
    return [attempt for attempts in attempts_by_target for attempt in attempts]


def call_contracts(
    targets: DataFrame, poller: Poller, run_at: datetime, connections: int | None = None
) -> DataFrame:
    """Poll ``targets`` and return the attempts in the call log schema, without ids.

    ``connections`` is divided among the cluster's current cores. Every evaluation repeats the RPC
    calls, so write the result once and use the stored rows downstream.
    """
    num_tasks, threads = _compute_parallelism(targets, connections)
    due = targets.withColumn("run_at", F.lit(to_utc(run_at)))
    return _poll_partitions(
        due.withColumn("_task", _target_partition_id(num_tasks)),
        poller,
        num_tasks,
        threads,
    )


def stream_contract_calls(
    targets: DataFrame, poller: Poller, runs: DataFrame, connections: int | None = None
) -> DataFrame:
    """Like ``call_contracts``, but stream the attempts for each run from ``stream_due_runs``."""
    num_tasks, threads = _compute_parallelism(targets, connections)
    # Each micro-batch has one run, so only one row per task is broadcast.
    task_runs = runs.withColumn(
        "_task", F.explode(F.sequence(F.lit(0), F.lit(num_tasks - 1)))
    )
    due = targets.withColumn("_task", _target_partition_id(num_tasks)).join(
        F.broadcast(task_runs), "_task"
    )
    return _poll_partitions(due, poller, num_tasks, threads)


def json_rpc_transport(node: str, call: ContractCall, seconds_left: float) -> str:
    """Send an ``eth_call`` request over HTTP or HTTPS using pooled connections."""
    url = urlsplit(node)
    if url.scheme not in CONNECTION_TYPES:
        raise ValueError("only http and https nodes are supported")
    params = [{"to": call.target["token_address"], "data": call.data}, "latest"]
    body = json.dumps(
        {"jsonrpc": "2.0", "id": 1, "method": "eth_call", "params": params}
    )
    path = (url.path or "/") + (f"?{url.query}" if url.query else "")

    def send_request(connection: http.client.HTTPConnection) -> tuple[int, bytes]:
        connection.timeout = seconds_left
        if connection.sock:
            connection.sock.settimeout(seconds_left)
        try:
            connection.request("POST", path, body, {"Content-Type": "application/json"})
            response = connection.getresponse()
            content = response.read()
        except Exception:
            connection.close()
            raise
        _idle_connections[node].append(connection)
        return response.status, content

    http_response = None
    # The pool may be empty, or the node may have closed the idle connection.
    with suppress(IndexError, ConnectionError):
        http_response = send_request(_idle_connections[node].pop())
    status, content = http_response or send_request(
        CONNECTION_TYPES[url.scheme](url.netloc)
    )
    payload = (
        json.loads(content)
        if status == http.client.OK
        else {"error": f"status {status}"}
    )
    if payload.get("result") is None:
        raise ConnectionError(f"the node refused the call: {payload.get('error')}")
    return payload["result"]


def _wait_for_workers(workers: Sequence[_RequestWorker]) -> None:
    while futures.wait([worker.finished for worker in workers], WATCH_SECONDS).not_done:
        for worker in workers:
            worker.cut_off_if_overdue()
    for worker in workers:
        worker.finished.result()


def _get_run_clock_time(target: Mapping[str, Any]) -> datetime:
    """Return the current time, adjusted by the clock offset of the target's run."""
    return datetime.now(UTC) + timedelta(seconds=target.get(CLOCK_LEAD, 0))


def _compute_parallelism(
    targets: DataFrame, connections: int | None
) -> tuple[int, int]:
    cores = targets.sparkSession.sparkContext.defaultParallelism
    connections = connections or cores * CONNECTIONS_PER_CORE
    if connections < cores:
        return connections, 1
    return max(cores, targets.count() // TARGETS_PER_TASK), connections // cores


def _target_partition_id(num_tasks: int) -> Column:
    return F.pmod(F.hash("wallet", "token_address"), F.lit(num_tasks))


def _poll_partitions(
    due: DataFrame, poller: Poller, num_tasks: int, threads: int
) -> DataFrame:
    schema = StructType.fromDDL(CALL_ATTEMPT)
    arrow_schema = to_arrow_schema(schema)

    def poll_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            attempts = poll_concurrently(batch.to_pylist(), poller, threads)
            yield pa.RecordBatch.from_pylist(attempts, arrow_schema)

    return (
        due.repartitionById(num_tasks, "_task")
        .drop("_task")
        .mapInArrow(poll_batches, schema)
    )
