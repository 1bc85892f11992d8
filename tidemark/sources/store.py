"""The balance store: the full snapshot history, partitioned by date and sorted by wallet."""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.periods import day_bucket, week_bucket
from tidemark.sources import schemas
from tidemark.sources.indexed import TOKEN_KEY, Granularity
from tidemark.sources.tables import DATE, NumberedTable
from tidemark.sources.versions import Clock

SQL_VIEW_NAME = "token_balances"

# Lineage lets a job detect rows it has already ingested: the source type, the source id, and the
# position in the batch or the run time. These columns are null for rows that were copied directly.
LINEAGE_COLUMNS = ("source", "source_id", "ordinal", "run_at")
STORE_SCHEMA = (
    f"{schemas.BALANCES}, day_bucket timestamp, week_bucket timestamp, "
    "source string, source_id bigint, ordinal int, run_at timestamp"
)
# Dictionary encoding stays enabled for wallets because it speeds up full scans. It also lets wallet
# lookups skip row groups; when cardinality is too high for a dictionary, a Bloom filter does that.
WRITER_OPTIONS = {
    "parquet.page.row.count.limit": Granularity.page,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.enabled#wallet": True,
}


class BalanceStore(NumberedTable):
    """Snapshot table. Writes add day and week buckets and fail entirely on a null snapshot field.

    The files also store the lowercase token address, so a lookup by wallet and token skips the
    pages of other wallets and of that wallet's other tokens.
    """

    # Reports break ties by highest id, so assign ids in order of batch, then position in the batch.
    tied_by = ("wallet", "queried_at")
    arrival = ("source_id", "ordinal")

    def __init__(
        self, spark: SparkSession, path: str, clock: Clock | None = None
    ) -> None:
        sort_columns = ("wallet", "symbol", "queried_at")
        super().__init__(
            spark,
            path,
            STORE_SCHEMA,
            dated_by="queried_at",
            sorted_by=sort_columns,
            clock=clock,
        )

    def insert(self, df: DataFrame, **notes: Any) -> int:
        """Insert snapshots with lowercase wallets. Repeated observations are not deduplicated."""
        return super().insert(normalize_wallets(df), **notes)

    def _conform(self, df: DataFrame) -> DataFrame:
        validated_df = df.withColumns(
            {name: _require_non_null(name) for name in schemas.SNAPSHOT_FIELDS}
        )
        lineage_defaults = {
            name: F.lit(None) for name in LINEAGE_COLUMNS if name not in df.columns
        }
        return super()._conform(
            with_buckets(validated_df).withColumns(lineage_defaults)
        )

    def _write(self, df: DataFrame, path: str) -> None:
        keyed_df = df.withColumn(TOKEN_KEY, F.lower("token_address"))
        keyed_df.write.options(**WRITER_OPTIONS).parquet(path, partitionBy=DATE)


def register_temp_view(
    snapshots: DataFrame, view_name: str = SQL_VIEW_NAME
) -> DataFrame:
    """Register and return a temporary SQL view of the snapshots with their day and week buckets."""
    with_buckets(snapshots).drop(*LINEAGE_COLUMNS).createOrReplaceTempView(view_name)
    return snapshots.sparkSession.table(view_name)


def normalize_wallets(snapshots: DataFrame) -> DataFrame:
    """Lowercase wallet addresses so that case variants share one history."""
    return snapshots.withColumn("wallet", F.lower("wallet"))


def with_buckets(snapshots: DataFrame) -> DataFrame:
    """Add the start of each snapshot's UTC day and week."""
    queried_at = F.col("queried_at")
    return snapshots.withColumns(
        {"day_bucket": day_bucket(queried_at), "week_bucket": week_bucket(queried_at)}
    )


def _require_non_null(column_name: str) -> Column:
    return F.coalesce(
        F.col(column_name), F.raise_error(f"a snapshot has no {column_name}")
    )
