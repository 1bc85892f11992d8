"""Polling run metadata: run times, target counts and the status of the latest run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.periods import EPOCH, to_utc, to_micros
from tidemark.operators.feed import run_log
from tidemark.operators.health import last_finished_run
from tidemark.operators.watchlist import Watchlist
from tidemark.sources import schemas
from tidemark.sources.inputs import TABLE_KEY_COLUMNS
from tidemark.sources.tables import KeyedTable, Table


class PollRunRecords(KeyedTable):
    """The ``poll_runs`` input table, with stored and lost target counts for successful runs."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{schemas.POLL_RUNS}, stored bigint, lost bigint"
        super().__init__(spark, path, schema, TABLE_KEY_COLUMNS["poll_runs"])

    def note(
        self,
        run_at: datetime,
        finished_at: datetime | None = None,
        succeeded: bool = False,
        stored: int | None = None,
        lost: int | None = None,
    ) -> None:
        """Upsert a row recording the start or the outcome of a run."""
        run_at = to_utc(run_at)
        values = map(
            F.lit,
            (to_micros(run_at - EPOCH), run_at, finished_at, succeeded, stored, lost),
        )
        run_df = (
            self.spark.range(1, numPartitions=1)
            .select(*values)
            .toDF(*self.schema.names)
        )
        self.put(run_df, **{"done": run_at.isoformat()} if succeeded else {})

    def has_finished(self, run_at: datetime) -> bool:
        """Return whether this run or a later one has succeeded."""
        last_success = self.notes.get("done")
        return last_success is not None and to_utc(run_at) <= datetime.fromisoformat(
            last_success
        )


class RunLog(KeyedTable):
    """Attempted and failed target counts per run."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "run_at timestamp, last_run_at timestamp, succeeded boolean, "
            "attempted_pairs bigint, failed_pairs bigint"
        )
        super().__init__(spark, path, schema, ["run_at"])

    def record(self, polls: DataFrame, watchlist: Watchlist) -> None:
        """Upsert the runs in ``polls``, which must contain all of their ``poll_successes``."""
        self.put(run_log(polls, watchlist))


class RunState(Table):
    """Single-row table holding the finish time and status of the latest run."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, "last_run_at timestamp, succeeded boolean")

    def create(self) -> None:
        """Initialise the table with no recorded run, unless it already exists."""
        if not self.exists:
            self._set(
                self.spark.range(1, numPartitions=1).select(F.lit(None), F.lit(False))
            )

    def backfill(self, snapshots: DataFrame) -> None:
        """If no run is recorded yet, treat the latest snapshot as a successful run."""
        if self.read().filter(F.col("last_run_at").isNotNull()).isEmpty():
            self._set(snapshots.agg(F.max("queried_at"), F.count("*") > 0))

    def record(self, runs: DataFrame) -> None:
        """Store the outcome of the most recently finished run, if there is one."""
        last_run = last_finished_run(runs).filter(F.col("last_run_at").isNotNull())
        if not last_run.isEmpty():
            self._set(last_run)

    def _set(self, state_df: DataFrame) -> None:
        self.replace(state_df.toDF(*self.schema.names))
