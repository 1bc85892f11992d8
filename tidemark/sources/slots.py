"""A streaming source of scheduled polling runs that uses their time slots as offsets.

Spark checkpoints an offset before running its micro-batch, so an interrupted run is replayed with
the same timestamp after a restart. Slots missed while the stream is down, or while an earlier run
is still in progress, are never backfilled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import TypedDict
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from tidemark.functions.periods import EPOCH, to_utc, to_micros
from tidemark.schedule import Schedule, system_clock
from tidemark.sources.versions import Clock

# Column holding how many seconds the service clock is ahead of the system clock.
CLOCK_LEAD = "clock_lead"


class SlotOffset(TypedDict):
    """The stream position in epoch microseconds, and whether a run is due at that time."""

    at: int | None
    due: bool
    lead: int


@dataclass
class SlotReader(DataSourceStreamReader):
    """Reads ``clock`` once per trigger. The first reading is treated as the startup time."""

    schedule: Schedule
    clock: Clock
    run_at_start: bool
    reached: SlotOffset | None = None

    def initialOffset(self) -> SlotOffset:
        return SlotOffset(at=None, due=False, lead=0)

    def latestOffset(self) -> SlotOffset:
        now = to_utc(self.clock())
        clock_lead = round((now - system_clock()).total_seconds())
        slot = to_micros(self.schedule.current_slot(now) - EPOCH)
        if self.reached is None:
            start = to_micros(now - EPOCH)
            self.reached = SlotOffset(
                at=start, due=self.run_at_start or start == slot, lead=clock_lead
            )
        elif slot > self.reached["at"]:
            self.reached = SlotOffset(at=slot, due=True, lead=clock_lead)
        return self.reached

    def partitions(self, start: SlotOffset, end: SlotOffset) -> list[InputPartition]:
        """Plan the run due at the ``end`` offset, if any. A clock rollback never repeats a run."""
        is_new = start["at"] is None or end["at"] > start["at"]
        return [
            InputPartition([(end["at"], end["lead"])] if end["due"] and is_new else [])
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple[int, int]]:
        return iter(partition.value)


def stream_due_runs(
    spark: SparkSession,
    schedule: Schedule,
    clock: Clock = system_clock,
    run_at_start: bool = True,
) -> DataFrame:
    """Stream one (``run_at``, ``CLOCK_LEAD``) row at startup and at the start of each slot.

    Each micro-batch has at most one run. A copy of ``clock`` is called in a separate Spark process.
    """

    class SlotDataSource(DataSource):
        """Data source registered per stream, because options can only carry strings."""

        registered_as = f"polling_slots_{uuid4().hex}"

        @classmethod
        def name(cls) -> str:
            return cls.registered_as

        def schema(self) -> str:
            return f"run_at bigint, {CLOCK_LEAD} bigint"

        def streamReader(self, schema: StructType) -> SlotReader:
            return SlotReader(schedule, clock, run_at_start)

    spark.dataSource.register(SlotDataSource)
    runs = spark.readStream.format(SlotDataSource.name()).load()
    return runs.withColumn("run_at", F.timestamp_micros("run_at"))
