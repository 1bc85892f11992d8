"""Persistent log of per-batch input, state and duration metrics for streaming jobs.

Spark collects these metrics while running a batch and reports them to its listeners, so recording
them requires no extra pass over the data.
"""

import json
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

from tidemark.sources.folders import Folder
from tidemark.sources.tables import create_empty_df

PROGRESS_SCHEMA = (
    "query string, batch_id bigint, started_at timestamp, milliseconds bigint, input_rows bigint, "
    "state_rows bigint, state_updated bigint, state_expired bigint, watermark timestamp, "
    "observed map<string,bigint>"
)
# Seconds to wait for the final listener events of terminated queries.
LAST_REPORT_TIMEOUT = 10


class ProgressLog:
    """Batch metrics for all queries whose checkpoints are under a job's ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._prefix = f"{folder}/"
        self._files = Folder(spark, f"{folder}/progress")

    def read(self) -> DataFrame:
        """Return one row per recorded batch, including its query's ``observed`` metrics."""
        if not self._files.names():
            return create_empty_df(self.spark, PROGRESS_SCHEMA)
        reader = self.spark.read.schema(PROGRESS_SCHEMA).option(
            "pathGlobFilter", "*.json"
        )
        return reader.json(self._files.path).withColumn(
            "watermark", F.nullif("watermark", F.timestamp_seconds(F.lit(0)))
        )

    @contextmanager
    def recording(self) -> Iterator[None]:
        """Record progress for queries that start and terminate within the ``with`` block."""
        listener = _ProgressListener(self._prefix, self._files)
        self.spark.streams.addListener(listener)
        try:
            yield
        finally:
            listener.await_last_reports()
            self.spark.streams.removeListener(listener)


class _ProgressListener(StreamingQueryListener):
    """Writes one small JSON file per batch for queries whose names start with ``prefix``."""

    def __init__(self, prefix: str, output_folder: Folder) -> None:
        self._prefix = prefix
        self._files = output_folder
        self._running: set[UUID] = set()
        self._changed = threading.Condition()

    def await_last_reports(self) -> None:
        with self._changed:
            self._changed.wait_for(lambda: not self._running, LAST_REPORT_TIMEOUT)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if (event.name or "").startswith(self._prefix):
            with self._changed:
                self._running.add(event.runId)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.runId not in self._running or "addBatch" not in progress.durationMs:
            return
        state_operators = progress.stateOperators
        observed = progress.observedMetrics.values()
        entry = {
            "query": progress.name.removeprefix(self._prefix),
            "batch_id": progress.batchId,
            "started_at": progress.timestamp,
            "milliseconds": progress.batchDuration,
            "input_rows": progress.numInputRows,
            "state_rows": sum(operator.numRowsTotal for operator in state_operators),
            "state_updated": sum(
                operator.numRowsUpdated for operator in state_operators
            ),
            "state_expired": sum(
                operator.numRowsRemoved for operator in state_operators
            ),
            "watermark": progress.eventTime.get("watermark"),
            "observed": {
                name: value for row in observed for name, value in row.asDict().items()
            },
        }
        self._files.publish(
            f"{progress.runId}-{progress.batchId}.json", json.dumps(entry)
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._changed:
            self._running.discard(event.runId)
            self._changed.notify_all()
