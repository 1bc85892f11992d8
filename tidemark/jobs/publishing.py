"""Reporting job: compute daily closes in one pass over the history, then build all wallet reports.

Reports need only the latest snapshot per wallet, token, symbol and day. These closes are bucketed
by wallet and sorted, so each report is computed per bucket without a shuffle. A hot wallet has no
more closes than any other wallet with the same tokens, so the buckets are not skewed.

Each run writes all its tables to a new folder, then publishes them atomically in a single commit.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.distributed.dealing import mark_bucketed, estimate_partition_count
from tidemark.functions.amounts import WIDE_AMOUNT
from tidemark.functions.periods import DAY
from tidemark.operators import closes, reports
from tidemark.session import get_max_shuffle_partitions
from tidemark.sources.folders import Folder
from tidemark.sources.tables import enable_timestamp_statistics
from tidemark.sources.versions import VersionLog

CLOSES = "closes"
SERIES_KEYS = ("wallet", "token_address", "symbol")
CLOSE_COLUMNS = ("id", "queried_at", "decimals", "balance")
CLOSE_SCHEMA = (
    "wallet string, token_address string, symbol string, day timestamp, "
    "id bigint, queried_at timestamp, decimals smallint, balance decimal(37,18)"
)
CLOSE_ORDER = ("wallet", "symbol", "day")
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "latest_balances": closes.latest_balances,
    "latest_by_token": closes.latest_by_token,
    "daily_balances": closes.daily_balances,
    "weekly_balances": closes.weekly_balances,
    "daily_report": reports.daily_report,
    "weekly_report": reports.weekly_report,
    "daily_yield": reports.daily_yield,
    "weekly_yield": reports.weekly_yield,
}


class ReportSet:
    """The report tables at ``path``, as of when it was opened or subsequently published."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        # The catalog would resolve a relative path against the warehouse directory.
        self.path = Folder(spark, path).absolute()
        self.versions = VersionLog(spark, self.path)

    def publish(self, snapshots: DataFrame, buckets: int | None = None) -> None:
        """Replace all tables atomically.

        Defaults to one bucket per shuffle partition, or more if the history is large.
        """
        buckets = buckets or max(
            get_max_shuffle_partitions(self.spark), estimate_partition_count(snapshots)
        )
        version_folder = self.versions.new_write()
        output_path = f"{self.path}/{version_folder}"
        daily_closes_df = closes.closes(
            snapshots, DAY, SERIES_KEYS, CLOSE_COLUMNS, whole_wallets=True
        )
        # Repartition so that each task holds exactly one bucket and writes one sorted file.
        repartitioned_df = daily_closes_df.withColumnRenamed(
            "bucket", "day"
        ).repartition(buckets, "wallet")
        with enable_timestamp_statistics(self.spark):
            with self._catalog_entry() as table_name:
                writer = repartitioned_df.write.bucketBy(buckets, "wallet").sortBy(
                    *CLOSE_ORDER
                )
                writer.saveAsTable(
                    table_name, format="parquet", path=f"{output_path}/{CLOSES}"
                )
            bucketed_df = self._bucketed(f"{output_path}/{CLOSES}", buckets)
            for name, build_report in REPORTS.items():
                build_report(bucketed_df).write.parquet(f"{output_path}/{name}")
        self.versions.commit(
            [version_folder], self.versions.folders, {"buckets": buckets}
        )

    def read(self, name: str) -> DataFrame:
        """Read one of the ``REPORTS``, or ``CLOSES``, which any report accepts as its snapshots."""
        if name not in (CLOSES, *REPORTS):
            raise ValueError(f"there is no published table {name!r}")
        if not self.versions.number:
            raise FileNotFoundError(f"no reports were published at {self.path}")
        path = f"{self.path}/{self.versions.folders[0]}/{name}"
        if name == CLOSES:
            return self._bucketed(path, self.versions.notes["buckets"])
        return self.spark.read.parquet(path)

    def control_figures(self) -> DataFrame:
        """Return row and symbol counts and min/max change or balance per stored table and wallet."""

        def read_amounts(name: str) -> DataFrame:
            df = self.read(name)
            amount = F.col("change" if "change" in df.columns else "balance").cast(
                WIDE_AMOUNT
            )
            labelled_df = df.withColumns({"table_name": F.lit(name), "amount": amount})
            return labelled_df.select("table_name", "wallet", "symbol", "amount")

        return (
            reduce(DataFrame.union, map(read_amounts, (CLOSES, *REPORTS)))
            .groupBy("table_name", "wallet")
            .agg(
                F.count("*").alias("records"),
                F.count_distinct("symbol").alias("symbols"),
                F.min("amount").alias("min_amount"),
                F.max("amount").alias("max_amount"),
            )
        )

    def _bucketed(self, path: str, buckets: int) -> DataFrame:
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({CLOSE_SCHEMA}) USING parquet CLUSTERED BY (wallet) "
                f"SORTED BY ({', '.join(CLOSE_ORDER)}) INTO {buckets:d} BUCKETS "
                f"LOCATION '{escaped_path}'"
            )
            return mark_bucketed(self.spark.table(table_name))

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing needs the catalog. Dropping it keeps the files."""
        table_name = f"tidemark_closes_{uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
