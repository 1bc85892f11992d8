"""Versioned Parquet tables with atomic commits.

Plain Parquet has no transactions, so a job that fails while overwriting a folder loses its data.
Instead, Spark writes each change to a new subfolder, and a small version file, published last,
lists the folders that make up the table::

    <table>/write=<name>/snapshot_date=2026-01-07/part-*.parquet
    <table>/_versions/12.json

A table supports one writer at a time and any number of concurrent readers.
"""

import math
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.distributed.joins import LookupJoin
from tidemark.distributed.ordering import ROW_BITS
from tidemark.functions.periods import utc_date
from tidemark.session import get_max_shuffle_partitions, setting
from tidemark.sources.versions import ALL_IDS, WRITE, Clock, VersionLog

DATE = "snapshot_date"
# Metadata keys for write metrics: the id high-water mark and the latest count of added rows.
LAST_ID, ADDED = "last_id", "added"
# Folder count at which small writes are compacted.
CROWDED_FOLDERS = 32
# Maximum number of leading-key values to push down to the scan for Parquet page skipping.
PUSHED_KEYS = 200
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
TIMESTAMP_ENCODING = "spark.sql.parquet.outputTimestampType"

# Partition dates in ISO format; None selects the whole table.
Dates = Collection[str] | None


class Table:
    """A table pinned to the version current when it was opened, plus this instance's commits.

    If ``dated_by`` is set, files are partitioned by the UTC date of that timestamp column, and
    changes rewrite only the affected partitions. ``notes`` holds metadata committed atomically with
    the data, such as the last applied batch. ``clock`` supplies commit timestamps for cleanup.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        dated_by: str | None = None,
        sorted_by: Sequence[str] = (),
        clock: Clock | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.dated_by = dated_by
        self.sorted_by = tuple(sorted_by)
        self.versions = VersionLog(spark, self.path, clock)
        self._ddl = schema

    @cached_property
    def schema(self) -> StructType:
        """The declared table schema."""
        return StructType.fromDDL(self._ddl)

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit, even an empty one."""
        return self.versions.number > 0

    @property
    def notes(self) -> Mapping[str, Any]:
        """The metadata of all commits, with the latest value for each key."""
        return {
            name: value for name, value in self.versions.notes.items() if name != ADDED
        }

    @property
    def last_added(self) -> int:
        """The number of rows added by the latest commit that tracked new rows."""
        return self.versions.notes.get(ADDED, 0)

    @property
    def dates(self) -> Mapping[str, int]:
        """The folder count of each non-empty date partition."""
        return (
            Counter(map(_parse_partition_date, self.versions.folders))
            if self.dated_by
            else {}
        )

    def read(self, dates: Dates = None) -> DataFrame:
        """Read the table, optionally restricted to the partitions for ``dates``."""
        return self.scan(dates).drop(DATE)

    def scan(self, dates: Dates = None) -> DataFrame:
        """Like ``read``, but keep the partition column to allow partition pruning."""
        return self._load(self._folders_of(dates)).drop(WRITE, "file")

    def scan_all_files(self) -> DataFrame:
        """Like ``scan``, but read every data file in storage, including unreferenced ones."""
        folders = sorted(self.versions.stored_writes())
        if self.dated_by:
            folders = [
                folder
                for write_dir in folders
                for folder in self.versions.partitions_of(write_dir)
            ]
        return self._load(folders).drop(WRITE, "file")

    def row_locations(self, dates: Dates = None) -> DataFrame:
        """Like ``scan``, but add a ``file`` column with the path of each row's data file."""
        return self._load(self._folders_of(dates)).drop(WRITE)

    def file_counts(self, dates: Dates = None) -> Mapping[str, int]:
        """Count the data files in each date partition using only the file listing."""
        return Counter(
            _parse_partition_date(file.rpartition("/")[0])
            for file in self.scan(dates).inputFiles()
        )

    def additions(self, version_numbers: Collection[int]) -> DataFrame:
        """Return the rows added by the given versions. The table's first column must be its id."""
        new_from = self.versions.additions(version_numbers)
        min_id_by_write = {
            _parse_write_id(folder): min_id for folder, min_id in new_from.items()
        }
        min_id_map = F.create_map(
            *(F.lit(part) for pair in min_id_by_write.items() for part in pair)
        )
        is_new = (
            F.col(self.schema.names[0])
            >= min_id_map.cast("map<string,bigint>")[F.col(WRITE)]
        )
        return self._load(list(new_from)).filter(is_new).select(*self.schema.names)

    def dates_of(self, df: DataFrame) -> Dates:
        """Return the partition dates in ``df``, or None if the table is unpartitioned or empty."""
        if self.dated_by is None or not self.versions.folders:
            return None
        dates_df = df.select(utc_date(F.col(self.dated_by)).cast("string")).distinct()
        return {date for (date,) in dates_df.collect()}

    def unseen(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return rows whose ``keys`` are not in the table. Equal keys must share the same date."""
        if not self.versions.folders:
            return df
        return df.join(
            self.read(self.dates_of(df)).select(*keys), list(keys), "left_anti"
        )

    def append(self, df: DataFrame, **notes: Any) -> int:
        """Append ``df`` without rewriting existing files and return the number of rows written."""
        self._change(df, [], notes, new_from=ALL_IDS)
        return self.last_added

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> int:
        """Idempotently append the rows whose ``keys`` are not yet in the table."""
        return self.append(self.unseen(df, keys))

    def replace(self, df: DataFrame, dates: Dates = None, **notes: Any) -> None:
        """Overwrite the whole table, or only the partitions for ``dates``, with ``df``."""
        is_initial_load = not self.versions.folders
        self._change(
            df, self._folders_of(dates), notes, ALL_IDS if is_initial_load else None
        )

    def upsert(
        self, df: DataFrame, keys: Sequence[str], scope: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing existing rows that match on ``keys``.

        If given, ``scope`` supplies the keys to delete instead, so a key can be removed entirely.
        """
        retained_df, folders = self._without(df if scope is None else scope, keys)
        self._change(retained_df.unionByName(self._conform(df)), folders, {})

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame], **notes: Any
    ) -> None:
        """Merge ``df`` with the existing rows in the same date partitions using ``merge_fn``."""
        dates = self.dates_of(df)
        self.replace(
            merge_fn(self.read(dates).unionByName(self._conform(df))), dates, **notes
        )

    def regroup_files(
        self, row_counts_by_date: Mapping[str, int], rows_per_file: int
    ) -> None:
        """Compact date partitions into sorted files, using a single file where a partition fits.

        Larger partitions share one shuffle. Their files cover disjoint ranges of the sort key, so
        a lookup can skip most of them.
        """
        range_cols = dict.fromkeys((DATE, *self.sorted_by, *self.schema.names))
        large_dates = {
            date: count
            for date, count in row_counts_by_date.items()
            if count > rows_per_file
        }
        small_dates = row_counts_by_date.keys() - large_dates.keys()
        num_files = math.ceil(sum(large_dates.values()) / rows_per_file)
        # Assign one date per task; hash partitioning would give some tasks several dates to sort.
        partition_id = (
            F.array_position(
                F.lit(sorted(small_dates)).cast("array<date>"), F.col(DATE)
            )
            - 1
        )
        compacted_df = (
            self.scan(small_dates)
            .repartitionById(max(len(small_dates), 1), partition_id.cast("int"))
            .unionByName(
                self.scan(large_dates).repartitionByRange(
                    max(num_files, 1), *range_cols
                )
            )
            .sortWithinPartitions(DATE, *self.sorted_by)
        )
        self._commit(
            compacted_df, self._folders_of(row_counts_by_date), {}, new_from=None
        )

    def _change(
        self,
        df: DataFrame,
        replaced_folders: list[str],
        notes: Mapping[str, Any],
        new_from: int | None = None,
    ) -> None:
        self._commit(
            self._lay_out(self._conform(df)), replaced_folders, notes, new_from
        )

    def _without(
        self, scope: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, list[str]]:
        """Return the rows to retain and folders to rewrite when deleting the keys in ``scope``."""
        folders = self._folders_of(self.dates_of(scope))
        delete_keys_df = scope.select(*keys)
        if self.dated_by and folders:
            folder = F.format_string(
                f"{WRITE}=%s/{DATE}=%s", WRITE, F.col(DATE).cast("string")
            )
            matched_df = self._load(folders).join(
                delete_keys_df, list(keys), "left_semi"
            )
            folders = [
                name for (name,) in matched_df.select(folder).distinct().collect()
            ]
        existing_df = self._load(folders).select(*self.schema.names)
        return existing_df.join(delete_keys_df, list(keys), "left_anti"), folders

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )

    def _lay_out(self, df: DataFrame) -> DataFrame:
        """Lay out rows for sorted, evenly sized files, splitting large date partitions."""
        if self.dated_by is None:
            return df.sortWithinPartitions(*self.sorted_by) if self.sorted_by else df
        dated_df = df.withColumn(DATE, utc_date(F.col(self.dated_by)))
        return dated_df.hint("rebalance", DATE).sortWithinPartitions(
            DATE, *self.sorted_by
        )

    def _commit(
        self,
        df: DataFrame,
        replaced_folders: list[str],
        notes: Mapping[str, Any],
        new_from: int | None,
    ) -> None:
        """Write ``df`` in its current layout and commit it with the observed write metrics."""
        write_dir = self.versions.new_write()
        observation = Observation()
        if metric_exprs := self._figures(new_from):
            df = df.observe(observation, *metric_exprs)
        with enable_timestamp_statistics(df.sparkSession):
            self._write(df, f"{self.path}/{write_dir}")
        added_folders = (
            self.versions.partitions_of(write_dir) if self.dated_by else [write_dir]
        )
        metrics = observation.get if metric_exprs else {}
        self.versions.commit(
            added_folders, replaced_folders, {**metrics, **notes}, new_from
        )

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path, partitionBy=DATE if self.dated_by else None)

    def _figures(self, new_from: int | None) -> list[Column]:
        return [] if new_from is None else [F.count("*").alias(ADDED)]

    def _load(self, folders: Sequence[str]) -> DataFrame:
        read_schema = f"{self._ddl}, {WRITE} string" + (
            f", {DATE} date" if self.dated_by else ""
        )
        if not folders:
            return create_empty_df(self.spark, f"{read_schema}, file string")
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        # Cap listing parallelism; by default Spark starts one task per folder just to list files.
        with setting(
            self.spark, LISTING_TASKS, self.spark.sparkContext.defaultParallelism
        ):
            df = reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
        return df.withColumn("file", F.col("_metadata.file_path"))

    def _folders_of(self, dates: Dates) -> list[str]:
        return [
            name
            for name in self.versions.folders
            if dates is None or _parse_partition_date(name) in dates
        ]


class NumberedTable(Table):
    """A table whose first column is a unique id.

    ``insert`` and ``upsert`` generate ids greater than all previous ones, while ``append`` and
    ``replace`` preserve the input ids. Ids are never reused. For new rows with equal ``tied_by``
    values, ids increase in ``arrival`` order.
    """

    tied_by: Sequence[str]
    arrival: Sequence[str] = ()

    def insert(self, df: DataFrame, **notes: Any) -> int:
        """Insert ``df`` with generated ids and return the number of rows written."""
        self._change_numbering(df.withColumn(self._id, F.lit(None)), [], notes)
        return self.last_added

    def upsert(
        self, df: DataFrame, keys: Sequence[str], scope: DataFrame | None = None
    ) -> None:
        retained_df, folders = self._without(df if scope is None else scope, keys)
        new_df = self._conform(df.withColumn(self._id, F.lit(None)))
        self._change_numbering(retained_df.unionByName(new_df), folders, {})

    @property
    def _id(self) -> str:
        return self.schema.names[0]

    def _figures(self, new_from: int | None) -> list[Column]:
        max_id = F.greatest(F.max(self._id), F.lit(self._last_id())).alias(LAST_ID)
        if new_from is None:
            return [max_id]
        return [max_id, F.count_if(F.col(self._id) >= new_from).alias(ADDED)]

    def _change_numbering(
        self, df: DataFrame, replaced_folders: list[str], notes: Mapping[str, Any]
    ) -> None:
        """Assign missing ids and commit. Tasks independently generate interleaved id sequences.

        Range partitioning splits a date or wallet of any size evenly while keeping rows with equal
        ``tied_by`` values together. AQE can only coalesce ranges, so the stride stays large enough.
        """
        first_id = self._last_id() + 1
        stride = get_max_shuffle_partitions(df.sparkSession)
        partition_id = F.spark_partition_id()
        offset = F.when(partition_id < stride, partition_id).otherwise(
            F.raise_error("the partition count changed")
        )
        row_index = F.monotonically_increasing_id().bitwiseAND(2**ROW_BITS - 1)
        numbered_df = (
            self._conform(df)
            .withColumn(DATE, utc_date(F.col(self.dated_by)))
            .repartitionByRange(DATE, *self.tied_by)
            .sortWithinPartitions(DATE, *self.arrival)
            .withColumn(
                self._id, F.coalesce(self._id, row_index * stride + offset + first_id)
            )
            .sortWithinPartitions(DATE, *self.sorted_by)
        )
        self._commit(numbered_df, replaced_folders, notes, first_id)

    def _last_id(self) -> int:
        """Return the id high-water mark, scanning the table only if it is not in the metadata."""
        last_id = self.notes.get(LAST_ID)
        if last_id is None and self.versions.folders:
            (last_id,) = self.read().agg(F.max(self._id)).first()
        return last_id or 0


class KeyedTable(Table):
    """An unpartitioned merge-on-read table where an update writes only the changed rows.

    Each update goes to its own delta folder, and a key resolves to its rows in the latest folder
    that contains it. Deltas are periodically compacted together, and are merged into the base
    folder once they have at least as many rows as the base.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        super().__init__(spark, path, schema, sorted_by=keys)
        self.keys = list(keys)

    def scan(self, dates: Dates = None) -> DataFrame:
        base_folders = self.versions.folders[:1]
        delta_folders = self.versions.folders[1:]
        if not delta_folders:
            return super().scan()
        changed_df = self._newest(self._load(delta_folders))
        unchanged_df = self._load(base_folders).join(changed_df, self.keys, "left_anti")
        return unchanged_df.select(*self.schema.names).unionByName(changed_df)

    def rows_of(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``lookup_df``."""
        if not self.versions.folders:
            return self.read()
        keys = lookup_df.select(*self.keys).distinct()
        return self._newest(
            LookupJoin(keys, self.keys).join(self._scan_for(keys), WRITE, "left_semi")
        )

    def put(self, df: DataFrame, **notes: Any) -> None:
        """Upsert ``df``, replacing all existing rows for its keys."""
        self._change(df, [], notes)
        base_folder, *delta_folders = self.versions.folders
        if len(delta_folders) < CROWDED_FOLDERS:
            return
        if self._load(delta_folders).count() < self._load([base_folder]).count():
            self._change(self._newest(self._load(delta_folders)), delta_folders, {})
        else:
            self.replace(self.read())

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame], **notes: Any
    ) -> None:
        """Merge ``df`` with the existing rows for the same keys using ``merge_fn``."""
        self.put(merge_fn(self.rows_of(df).unionByName(self._conform(df))), **notes)

    def _scan_for(self, keys: DataFrame) -> DataFrame:
        existing_df = self._load(self.versions.folders)
        (leading_key_values,) = (
            keys.select(self.keys[0])
            .distinct()
            .limit(PUSHED_KEYS + 1)
            .toArrow()
            .columns
        )
        if len(leading_key_values) > PUSHED_KEYS:
            return existing_df
        return existing_df.filter(
            F.col(self.keys[0]).isin(leading_key_values.to_pylist())
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        write_ids = F.lit([_parse_write_id(folder) for folder in self.versions.folders])
        recency_window = Window.partitionBy(*self.keys).orderBy(
            -F.array_position(write_ids, F.col(WRITE))
        )
        ranked_df = df.withColumn("_age", F.rank().over(recency_window))
        return ranked_df.filter("_age = 1").select(*self.schema.names)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    fields = StructType.fromDDL(schema)
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
    return spark.range(1).select(*columns).limit(0)


def enable_timestamp_statistics(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily write TIMESTAMP_MICROS; the default INT96 has no statistics for data skipping."""
    return setting(spark, TIMESTAMP_ENCODING, "TIMESTAMP_MICROS")


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0].partition("=")[2]


def _parse_partition_date(folder: str) -> str:
    return folder.rpartition("=")[2]
