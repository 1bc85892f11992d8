"""Scheduled polling service that streams node replies and stores them one run at a time."""

import logging
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.periods import EPOCH
from tidemark.jobs.tracking import Tracker
from tidemark.schedule import SECOND, Schedule
from tidemark.sources.nodes import stream_contract_calls
from tidemark.sources.slots import stream_due_runs
from tidemark.streaming.base import run_until_stopped, start_query
from tidemark.streaming.progress import ProgressLog

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PollingService:
    """Triggers a polling run at the start of each ``schedule`` slot on the ``tracker``'s clock.

    It also polls on startup unless ``run_at_start`` is false. An interrupted run is completed
    first, but missed slots are not backfilled. ``targets`` overrides the watchlist's targets; its
    extra columns are passed to the transport along with ``run_at``.
    """

    tracker: Tracker
    schedule: Schedule
    run_at_start: bool = True
    targets: DataFrame | None = None

    @property
    def progress(self) -> ProgressLog:
        """The log written by ``run``: duration and attempted and failed calls per polling run."""
        return ProgressLog(self.tracker.spark, self._folder)

    def replies(self) -> DataFrame:
        """Return a stream of call attempts, one batch per run, in the call log schema without ids.

        Nodes are called when a batch is evaluated. Its first row is a marker with only ``run_at``
        set, so a consumer can identify the due run without calling nodes, even with no targets.
        """
        tracker = self.tracker
        targets = tracker.watchlist.targets() if self.targets is None else self.targets
        runs = stream_due_runs(
            tracker.spark, self.schedule, tracker.clock, self.run_at_start
        )
        attempts = stream_contract_calls(
            targets, tracker.poller, runs, tracker.connections
        )
        return runs.select("run_at").unionByName(attempts, allowMissingColumns=True)

    def start(self) -> StreamingQuery:
        """Start the polling query, which checks the clock once a second."""
        metrics = F.count("method").alias("attempts"), F.count("error").alias(
            "failures"
        )
        replies = self.replies().observe("calls", *metrics)
        return start_query(replies, self._store_run, self._checkpoint, every=SECOND)

    def run(self) -> None:
        """Poll until SIGINT or SIGTERM, letting any in-progress run finish."""
        with self.progress.recording():
            run_until_stopped(lambda: [self.start()])

    @property
    def _folder(self) -> str:
        return f"{self.tracker.folder}/polling"

    @property
    def _checkpoint(self) -> str:
        return f"{self._folder}/checkpoint"

    def _store_run(self, replies: DataFrame, _batch_id: int) -> None:
        marker_row = replies.select(F.unix_micros("run_at")).first()
        if marker_row is None:
            return
        run_at = EPOCH + timedelta(microseconds=marker_row[0])
        try:
            self.tracker.record(run_at, replies.filter(F.col("method").isNotNull()))
        except Exception:
            # If the query was stopped, fail the batch so the run is completed after a restart.
            queries = self.tracker.spark.streams.active
            if not any(
                query.name == self._checkpoint and query.isActive for query in queries
            ):
                raise
            log.exception(
                "the run of %s failed; the next one is not affected", run_at.isoformat()
            )
