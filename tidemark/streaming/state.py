"""Streaming jobs that keep per-key state in Spark's state store.

Each batch looks up only its own keys and emits those that changed, which are then written without
reading the stored result. Cost therefore scales with the size of the batch, not the history.

Spark's built-in aggregates combine rows map-side and can read a stream directly. In two cases an
upstream query instead pre-aggregates each batch into the job's inbox, which the stateful query
reads: Python state functions have no map-side combine, so a hot wallet key would overload one
task, and a store's new rows can only be read batch by batch.
"""

from abc import abstractmethod
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from datetime import timedelta
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructType, TimestampType

from tidemark.schedule import SECOND
from tidemark.session import setting
from tidemark.sources.folders import Folder
from tidemark.sources.inputs import FileStreamSource, Stream, TableStreamSource
from tidemark.sources.tables import create_empty_df
from tidemark.streaming.base import StreamJob, start_query

# Keep state on executor disks and checkpoint only each batch's changes. Explicit session settings
# take precedence. A job's state store provider and partition count are fixed at its first start.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
INBOX_POLL_INTERVAL = 5 * SECOND
# The first batch to start after an inbox write may have been planned before it. The second is
# guaranteed to see the data, and is committed by the time the third starts.
INBOX_RETENTION_BATCHES = 3
SIGN_COLUMN = "sign"


class Inbox:
    """A staging area for named batches, each of which a stream reads atomically and only once."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self._batches = 0
        self._passing: deque[tuple[int, str]] = deque()

    def deliver(self, name: str, df: DataFrame) -> None:
        """Stage ``df`` permanently, unless a batch with this name already exists."""
        self._folder.write_once(f"delivery-{name}", df.write.parquet)

    def pass_on(self, df: DataFrame, batch_id: int) -> None:
        """Stage a batch from an upstream query, retaining it only until it has been consumed."""
        if self._folder.write_once(name := f"delivery-{batch_id}", df.write.parquet):
            self._passing.append((self._batches + INBOX_RETENTION_BATCHES, name))

    def note_batch(self) -> None:
        """Record the start of a reader batch and delete consumed batches staged by this instance.

        The latest staged batch is retained because the upstream query may still replay it.
        """
        self._batches += 1
        while len(self._passing) > 1 and self._passing[0][0] <= self._batches:
            self._folder.delete(self._passing.popleft()[1])

    def stream(self, schema: StructType) -> DataFrame:
        """Return a stream of the staged rows. Each micro-batch reads all pending data."""
        return self.spark.readStream.schema(schema).parquet(
            self._folder.path_of("delivery-*")
        )


class StatefulJob(StreamJob):
    """A job whose ``apply`` receives state changes and must consume them fully."""

    # Whether ``track`` does a map-side combine of each key's rows before the shuffle.
    combines = True

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.inbox = Inbox(spark, f"{folder}/inbox")

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        """Pre-aggregate a prepared batch before it is staged in the inbox. No-op by default."""
        return batch_df

    @abstractmethod
    def track(self, df: DataFrame) -> DataFrame:
        """Apply the stateful transformation to prepared or reduced rows and return the changes."""

    def _queries(self, stream: Stream, every: timedelta | None) -> list[StreamingQuery]:
        if self.combines and not isinstance(stream, TableStreamSource):
            df = (
                stream.rows(whole_backlog=True)
                if isinstance(stream, FileStreamSource)
                else stream
            )
            return [self._start_tracking(self.prepare(df), every)]

        # Reset the batch count on each start, as an earlier batch may have failed to commit.
        self.inbox = Inbox(self.spark, f"{self.folder}/inbox")

        def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.inbox.pass_on(self.reduce(batch_df), batch_id)

        # Stage the backlog first, so the stateful query processes it as a single batch.
        self._follow(stream, stage_batch, "delivered", None).awaitTermination()
        schema = (
            stream.table.schema
            if isinstance(stream, TableStreamSource)
            else stream.schema
        )
        reduced = self.reduce(self.prepare(create_empty_df(self.spark, schema.toDDL())))
        df = self.inbox.stream(reduced.schema)
        if every is None:
            return [self._start_tracking(df, None)]
        stateful_query = self._start_tracking(df, min(every, INBOX_POLL_INTERVAL))
        return [self._follow(stream, stage_batch, "delivered", every), stateful_query]

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.inbox.note_batch()
        super()._process(batch_df, batch_id)

    def _start_tracking(self, df: DataFrame, every: timedelta | None) -> StreamingQuery:
        with ExitStack() as stack:
            for name, value in STATE_SETTINGS.items():
                if self.spark.conf.get(name, None) is None:
                    stack.enter_context(setting(self.spark, name, value))
            return start_query(
                self.track(df), self._process, f"{self.folder}/checkpoint", every
            )


def stream_state_changes(
    df: DataFrame,
    keys: Sequence[str],
    row_type: type[NamedTuple],
    merge_fn: Callable[[list], list],
) -> DataFrame:
    """Keep a short list of rows in state for each key and return a stream of its changes.

    ``row_type`` defines the non-key columns, with timestamps in microseconds. ``merge_fn`` takes a
    key's stored and incoming rows and returns its new state. When the state changes, all old rows
    are emitted with ``SIGN_COLUMN`` set to -1, and all new rows with 1.
    """
    ts_columns = [
        field.name for field in df.schema if isinstance(field.dataType, TimestampType)
    ]
    encoded = df.select(*keys, *row_type._fields).withColumns(
        {c: F.unix_micros(c) for c in ts_columns}
    )
    state_schema = StructType().add(
        "rows", ArrayType(encoded.drop(*keys).schema.toNullable())
    )
    output_schema = encoded.schema.toNullable().add(SIGN_COLUMN, "integer")

    def update_state(
        key: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator:
        old = [row_type(*row) for row in state.get[0]] if state.exists else []
        chunks = ([pdf[name].tolist() for name in row_type._fields] for pdf in pdfs)
        new = merge_fn(
            old + [row_type(*row) for columns in chunks for row in zip(*columns)]
        )
        if new != old:
            state.update(([tuple(row) for row in new],))
            changes = [
                (*key, *row, sign)
                for sign, rows in ((-1, old), (1, new))
                for row in rows
            ]
            yield pd.DataFrame(changes, columns=output_schema.names, dtype=object)

    changes = encoded.groupBy(*keys).applyInPandasWithState(
        update_state, output_schema, state_schema, "update", GroupStateTimeout.NoTimeout
    )
    return changes.withColumns({name: F.timestamp_micros(name) for name in ts_columns})
