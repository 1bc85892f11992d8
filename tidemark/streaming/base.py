"""Base class and shared helpers for starting, stopping and resuming streaming jobs."""

import signal
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.distributed.checkpoints import cached
from tidemark.jobs.compaction import compact_if_fragmented
from tidemark.schedule import validate_interval
from tidemark.sources.inputs import FileStreamSource, Stream, TableStreamSource
from tidemark.sources.tables import KeyedTable, Table
from tidemark.streaming.progress import ProgressLog

LAST_BATCH_KEY = "last_batch"

BatchHandler = Callable[[DataFrame, int], None]


class StreamJob(ABC):
    """A streaming job that stores its output tables and checkpoint under one ``folder``.

    Spark replays an unfinished micro-batch after a restart, so ``apply`` must be idempotent. A job
    opened on the same folder resumes from the checkpoint. ``run`` records per-batch metrics in
    ``progress``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.progress = ProgressLog(spark, folder)

    def prepare(self, df: DataFrame) -> DataFrame:
        """Apply stateless, row-level transformations. These determine which columns are read."""
        return df

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result."""

    def start(
        self, stream: Stream, every: timedelta | None = None
    ) -> list[StreamingQuery]:
        """Process the available data and stop, or trigger at each multiple of ``every`` in UTC.

        Return the job's active queries, ordered from upstream to downstream.
        """
        return self._queries(
            stream, None if every is None else validate_interval(every)
        )

    def run(self, stream: Stream, every: timedelta | None = None) -> DataFrame:
        """Like ``start``, but block until the job finishes or is stopped, and return the result."""
        with self.progress.recording():
            run_until_stopped(lambda: self.start(stream, every))
        return self.result()

    def table(self, name: str, schema: str, dated_by: str | None = None) -> Table:
        """Open one of the job's tables."""
        return Table(self.spark, f"{self.folder}/{name}", schema, dated_by)

    def keyed_table(self, name: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        """Open one of the job's tables whose rows are upserted by key."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys)

    def _queries(self, stream: Stream, every: timedelta | None) -> list[StreamingQuery]:
        return [self._follow(stream, self._process, "checkpoint", every)]

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        self.apply(batch, batch_id)
        compact_if_fragmented(
            *(attr for attr in vars(self).values() if isinstance(attr, Table))
        )

    def _follow(
        self,
        stream: Stream,
        handler: BatchHandler,
        checkpoint_name: str,
        every: timedelta | None,
    ) -> StreamingQuery:
        """Start a query that passes each prepared micro-batch of ``stream`` to ``handler``."""
        checkpoint_path = f"{self.folder}/{checkpoint_name}"
        if not isinstance(stream, TableStreamSource):
            stream_df = (
                stream.rows() if isinstance(stream, FileStreamSource) else stream
            )
            return start_query(self.prepare(stream_df), handler, checkpoint_path, every)

        def handle_versions(versions_df: DataFrame, batch_id: int) -> None:
            handler(self.prepare(stream.rows_of(versions_df)), batch_id)

        return start_query(stream.versions(), handle_versions, checkpoint_path, every)


def start_query(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint_path: str,
    every: timedelta | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query in update mode, named after its checkpoint path."""
    if every is None:
        trigger = {"availableNow": True}
    else:
        trigger = {"processingTime": f"{every.total_seconds():.0f} seconds"}
    return (
        stream_df.writeStream.queryName(checkpoint_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("update")
        .trigger(**trigger)
        .foreachBatch(handler)
        .start()
    )


def run_until_stopped(start_queries: Callable[[], Sequence[StreamingQuery]]) -> None:
    """Start the queries and stop them all when one finishes or fails, or on SIGINT or SIGTERM.

    Unless a query has failed, shutdown is graceful: each may finish its current micro-batch.
    """
    queries: Sequence[StreamingQuery] = ()
    try:
        with _handle_stop_signals() as stop_requested:
            queries = start_queries()
            while not stop_requested.is_set() and not any(
                q.awaitTermination(1) for q in queries
            ):
                pass
        for query in queries:
            last_batch_ts = _get_last_batch_timestamp(query)
            while (
                query.isActive
                and query.status["isTriggerActive"]
                and _get_last_batch_timestamp(query) == last_batch_ts
            ):
                query.awaitTermination(1)
            query.stop()
    finally:
        for query in queries:
            query.stop()


def merge_once(
    table: Table,
    df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Call ``Table.merge`` unless the batch was already applied, to avoid double counting."""
    if not is_batch_applied(table, batch_id):
        table.merge(df, merge_fn, **{LAST_BATCH_KEY: batch_id})


def is_batch_applied(table: Table, batch_id: int) -> bool:
    """Return whether this batch was already applied to ``table``, for example by ``merge_once``."""
    last_batch_id = table.notes.get(LAST_BATCH_KEY, -1)
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.path} is ahead of the stream; was its checkpoint replaced?"
        )
    return last_batch_id == batch_id


@contextmanager
def first_deliveries(
    batch: DataFrame, ledger: Table, id_column: str
) -> Iterator[DataFrame]:
    """Yield the deduplicated rows of ``batch`` whose ids are not yet in ``ledger``.

    They are appended to ``ledger`` only after the block succeeds, so an interruption causes them to
    be redelivered. Duplicates share a date, so only the batch's date partitions are scanned.
    """
    with cached(ledger.unseen(batch.distinct(), [id_column])) as new_df:
        yield new_df
        ledger.append(new_df)


def _get_last_batch_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress if query.isActive else None
    return progress and progress.timestamp


@contextmanager
def _handle_stop_signals() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM. Only the main thread can handle signals."""
    stop_requested = threading.Event()
    is_main_thread = threading.current_thread() is threading.main_thread()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in ((signal.SIGINT, signal.SIGTERM) if is_main_thread else ())
    }
    try:
        yield stop_requested
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
