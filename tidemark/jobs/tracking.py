"""The write path of a polling run: log RPC calls, store snapshots and record the outcome."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidemark.distributed.checkpoints import cached
from tidemark.functions.periods import to_utc
from tidemark.jobs import ingest
from tidemark.jobs.compaction import compact_if_fragmented
from tidemark.jobs.polling import LAST_RUN_KEY, CallLog, failover_order
from tidemark.jobs.runs import PollRunRecords
from tidemark.jobs.validation import validate_watchlist
from tidemark.operators.polls import assemble_snapshots, best_replies
from tidemark.operators.watchlist import Watchlist
from tidemark.schedule import system_clock
from tidemark.sources.inputs import read_input, read_inputs, table_path
from tidemark.sources.nodes import Poller, RetryPolicy, Transport, call_contracts
from tidemark.sources.schemas import WATCH_TABLES
from tidemark.sources.store import BalanceStore
from tidemark.sources.versions import Clock

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Tracker:
    """Polls the watchlist in ``data_dir``, loaded once, using the RPC nodes configured there.

    Writes the ``rpc_calls``, ``balances`` and ``poll_runs`` tables to the ``output`` directory,
    which defaults to ``data_dir``.
    """

    spark: SparkSession
    data_dir: str
    transport: Transport
    connections: int | None = None
    policy: RetryPolicy = RetryPolicy()
    clock: Clock = system_clock
    output: str | None = None

    @cached_property
    def watchlist(self) -> Watchlist:
        """The valid watchlist entries."""
        return validate_watchlist(
            *read_inputs(self.spark, self.data_dir, *WATCH_TABLES)
        )

    @cached_property
    def poller(self) -> Poller:
        """The RPC poller. Requires at least one valid endpoint."""
        endpoints = failover_order(
            read_input(self.spark, self.data_dir, "rpc_endpoints")
        )
        return Poller(self.transport, endpoints, self.policy)

    @property
    def folder(self) -> str:
        """The output directory."""
        return self.output or self.data_dir

    def call_log(self) -> CallLog:
        """Return the log of all RPC call attempts."""
        return CallLog(self.spark, table_path(self.folder, "rpc_calls"))

    def store(self) -> BalanceStore:
        """Return the balance store, where each snapshot is tagged with its ``run_at``."""
        return BalanceStore(self.spark, table_path(self.folder, "balances"))

    def runs(self) -> PollRunRecords:
        """Return the table of run times, outcomes, and stored and lost target counts."""
        return PollRunRecords(self.spark, table_path(self.folder, "poll_runs"))

    def run(self, run_at: datetime) -> None:
        """Execute the run scheduled for ``run_at``, or resume it if it was interrupted."""
        targets = self.watchlist.targets()
        self.record(
            run_at, call_contracts(targets, self.poller, run_at, self.connections)
        )

    def record(self, run_at: datetime, attempts: DataFrame) -> None:
        """Write a run's results. ``attempts`` is evaluated only if its calls are not yet logged.

        Each table commits the run identifier together with its rows, so reruns are idempotent.
        """
        runs, counts = self.runs(), None
        if runs.has_finished(run_at):
            return
        runs.note(run_at)
        try:
            counts = self._store(to_utc(run_at), attempts)
        finally:
            finished_at = max(to_utc(self.clock()), to_utc(run_at))
            runs.note(run_at, finished_at, counts is not None, *counts or ())
        log.info(
            "the run of %s stored %d targets and lost %d",
            to_utc(run_at).isoformat(),
            *counts
        )

    def _store(self, run_at: datetime, attempts: DataFrame) -> tuple[int, int]:
        """Write the run and return the stored and lost target counts from the write tasks."""
        call_log = self.call_log()
        store = self.store()
        marker = {LAST_RUN_KEY: run_at.isoformat()}
        lost_table = ingest.lost_polls_table(self.spark, store.path)
        calls = call_log.add_run(attempts, run_at)
        with cached(assemble_snapshots(best_replies(calls), self.watchlist)) as polls:
            if not marker.items() <= lost_table.notes.items():
                lost_table.append(ingest.lost_polls(polls), **marker)
            if not marker.items() <= store.notes.items():
                store.insert(ingest.complete_polls(polls), **marker)
        compact_if_fragmented(call_log, store, lost_table)
        return store.last_added, lost_table.last_added
