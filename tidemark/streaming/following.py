"""Load a store run by run, stream it into the dashboard, and log the resulting metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.distributed.checkpoints import new_checkpoint_path
from tidemark.jobs.compaction import compact, compact_if_fragmented
from tidemark.jobs.ingest import ingest_calls
from tidemark.operators.watchlist import Watchlist
from tidemark.sources.folders import Folder
from tidemark.sources.inputs import stream_path
from tidemark.sources.store import BalanceStore
from tidemark.sources.tables import KeyedTable
from tidemark.streaming.current import Dashboard

LOG_SCHEMA = (
    "stage int, run_at timestamp, new_records bigint, records bigint, wallet_count bigint, "
    "token_count bigint, last_query timestamp"
)


class StoreDashboardPipeline:
    """Loads ``store`` in stages and writes the dashboard metrics to ``log`` after each one.

    Stage 0 loads the history and each later stage ingests one run. Every step is idempotent and a
    stage's log row is written last, so a job restarted on the same ``folder`` completes the
    interrupted stage without losing or double-counting rows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.store = BalanceStore(spark, f"{folder}/store")
        self.log = KeyedTable(spark, f"{folder}/log", LOG_SCHEMA, ["stage"])

    def run(
        self, history: DataFrame, calls: DataFrame, watchlist: Watchlist
    ) -> DataFrame:
        """Process the stages that are not logged yet, oldest run first, and return the log."""
        if not self.store.exists:
            self.store.append(history)
        if not self.log.exists:
            self._end_stage(0, None)
        run_paths = self._write_new_runs(calls)
        for stage, run_micros in enumerate(
            sorted(run_paths), start=self.log.notes["stage"] + 1
        ):
            run_calls = self.spark.read.schema(calls.schema).parquet(
                run_paths[run_micros]
            )
            ingest_calls(run_calls, watchlist, self.store)
            # Compact the whole store once after the bulk load, then only fragmented partitions.
            if stage == 1:
                compact(self.store)
            else:
                compact_if_fragmented(self.store)
            self._end_stage(stage, run_micros)
        return self.log.read()

    def _write_new_runs(self, calls: DataFrame) -> dict[int, str]:
        """Write the calls of unlogged runs in one pass, partitioned by run.

        Return the partition paths keyed by run start time in microseconds. The schedule bounds
        the number of partitions.
        """
        staging = Folder(self.spark, new_checkpoint_path(self.spark, "calls-by-run"))
        new_calls = calls.join(self.log.read(), "run_at", "left_anti")
        by_run = new_calls.withColumn("run", F.unix_micros("run_at")).hint(
            "rebalance", "run"
        )
        by_run.write.parquet(staging.path, partitionBy="run")
        partitions = (name for name in staging.names() if name.startswith("run="))
        return {
            int(name.removeprefix("run=")): staging.path_of(name) for name in partitions
        }

    def _end_stage(self, stage: int, run_micros: int | None) -> None:
        """Resume the dashboard from its checkpoint, process new rows, and log its metrics."""
        dashboard = Dashboard(self.spark, f"{self.folder}/dashboard")
        metrics = dashboard.run(stream_path(self.spark, self.store.path, "balances"))
        entry = metrics.withColumns(
            {
                "stage": F.lit(stage),
                "run_at": F.timestamp_micros(F.lit(run_micros).cast("bigint")),
                "new_records": F.col("records") - self.log.notes.get("records", 0),
            }
        )
        self.log.put(entry, stage=stage, records=metrics.select("records").first()[0])
