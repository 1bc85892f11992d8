"""Batch and streaming readers for the input tables, using their declared schemas."""

import posixpath
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sources.indexed import TOKEN_KEY, IndexedStore
from tidemark.sources.schemas import INPUT_TABLES
from tidemark.sources.splits import read_with_split_size
from tidemark.sources.tables import KeyedTable, Table

# Input tables that are partitioned by date when this library writes them.
DATE_PARTITION_COLUMNS = {"balances": "queried_at", "rpc_calls": "queried_at"}
# Input tables that are upserted by key.
TABLE_KEY_COLUMNS = {"poll_runs": ["run_id"]}
# Maximum split size for file streams. Smaller splits would leave few rows to aggregate per window.
STREAM_SPLIT_BYTES = 64 * 2**20
# Maximum split size for the stored history: one to two million snapshots per task.
HISTORY_SPLIT_BYTES = 32 * 2**20


@dataclass(frozen=True)
class FileStreamSource:
    """Streams rows from existing and newly arriving Parquet files at ``path``."""

    spark: SparkSession
    path: str
    schema: StructType
    files_per_batch: int

    def rows(self, whole_backlog: bool = False) -> DataFrame:
        """Return the stream. With ``whole_backlog``, each micro-batch reads all pending files."""
        parent, basename = posixpath.split(self.path.rstrip("/"))
        # A file stream only accepts a single file if its path is a glob pattern.
        pattern = posixpath.join(
            parent, "{" + re.sub(r"([\\{},])", r"\\\1", basename) + "}"
        )
        options = {} if whole_backlog else {"maxFilesPerTrigger": self.files_per_batch}

        def read_stream(session: SparkSession) -> DataFrame:
            return (
                session.readStream.schema(self.schema)
                .options(**options)
                .parquet(pattern)
            )

        return read_with_split_size(self.spark, read_stream, STREAM_SPLIT_BYTES)


@dataclass(frozen=True)
class TableStreamSource:
    """Streams each row added to a Tidemark table once.

    Spark streams the table's version files, so uncommitted writes and compactions emit no rows.
    Deletes are not propagated, and an updated row is emitted again with its new id.
    """

    table: Table

    def versions(self) -> DataFrame:
        """Return a stream with the ``number`` of each table version."""
        reader = self.table.spark.readStream.option("pathGlobFilter", "*.json")
        version = (
            F.substring_index("_metadata.file_name", ".", 1)
            .cast("bigint")
            .alias("number")
        )
        return reader.text(f"{self.table.path}/_versions", wholetext=True).select(
            version
        )

    def rows_of(self, versions: DataFrame) -> DataFrame:
        """Return the rows added by a micro-batch of versions."""
        return self.table.additions([version for (version,) in versions.collect()])


Stream = DataFrame | FileStreamSource | TableStreamSource


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table in ``data_dir``."""
    return posixpath.join(data_dir, f"{table_name}.parquet")


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_path(spark, table_path(data_dir, table_name), table_name)


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple input tables from ``data_dir``."""
    return [read_input(spark, data_dir, table_name) for table_name in table_names]


def read_path(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read ``path`` with the schema of the input table ``table_name``.

    ``path`` may be plain Parquet or a Tidemark table, such as a balance store.
    """
    if table_name == "balances":
        return read_with_split_size(
            spark,
            lambda session: _read_rows(session, path, table_name),
            HISTORY_SPLIT_BYTES,
        )
    return _read_rows(spark, path, table_name)


def stream_input(spark: SparkSession, data_dir: str, table_name: str) -> Stream:
    """Return a streaming source for an input table in ``data_dir``."""
    return stream_path(spark, table_path(data_dir, table_name), table_name)


def stream_path(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int = 10_000
) -> Stream:
    """Stream existing and new rows at ``path`` with the schema of ``table_name``.

    ``path`` may be an append-only directory of Parquet files or a Tidemark table.
    """
    if (table := _open_table(spark, path, table_name)).exists:
        return TableStreamSource(table)
    # Read first to fail fast on an invalid path, which a glob would treat as an empty stream.
    return FileStreamSource(
        spark, path, read_path(spark, path, table_name).schema, files_per_batch
    )


def _read_rows(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    extra_columns = f", {TOKEN_KEY} string" if table_name == "balances" else ""
    for table in (
        _open_table(spark, path, table_name, extra_columns),
        IndexedStore(spark, path),
    ):
        if table.exists:
            return table.scan()
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(path)


def _open_table(
    spark: SparkSession, path: str, table_name: str, extra_columns: str = ""
) -> Table:
    if table_name in TABLE_KEY_COLUMNS:
        return KeyedTable(
            spark, path, INPUT_TABLES[table_name], TABLE_KEY_COLUMNS[table_name]
        )
    return Table(
        spark,
        path,
        INPUT_TABLES[table_name] + extra_columns,
        DATE_PARTITION_COLUMNS.get(table_name),
    )
