"""Window computations over each series' raw snapshots, in one shuffle regardless of skew.

A regular series is a single window partition. A hot series, one with too many rows for a single
task, is split into hourly slices, each padded with the nearest snapshots from neighbouring slices.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.distributed.joins import find_hot_keys
from tidemark.distributed.newest import RECENCY_ORDER, newest
from tidemark.functions.periods import HOUR, period_start

SLICE, BORROWED = "_slice", "_borrowed"
# A single task sorts this many rows quickly, so a smaller series is never worth splitting.
MIN_BUSY_ROWS = 100_000
# Each window buffers its own copy of a task's rows, so size tasks by rows, not compressed bytes.
ROWS_PER_TASK = 500_000


class Timeline(NamedTuple):
    """Snapshot rows and their window partition columns (``groups``).

    Rows flagged as ``BORROWED`` are copies from neighbouring slices. They only provide window
    context and must be dropped afterwards.
    """

    rows: DataFrame
    groups: Sequence[str]

    @property
    def is_cut(self) -> bool:
        """Whether each series is split into hourly window partitions."""
        return SLICE in self.groups

    @property
    def in_order(self) -> WindowSpec:
        """Window partitioned by ``groups`` and ordered from oldest to newest."""
        return Window.partitionBy(*self.groups).orderBy(*RECENCY_ORDER)


def apply_over_timelines(
    snapshots: DataFrame,
    keys: Sequence[str],
    reach: int,
    compute: Callable[[Timeline], DataFrame],
    repeats: bool = True,
) -> DataFrame:
    """Apply ``compute`` to regular and hot series separately and union the results.

    Each snapshot's window partition includes the latest snapshot for each of the ``reach``
    distinct timestamps before and after it. If ``compute`` does not need duplicates, pass
    ``repeats=False`` to first deduplicate hot series to the latest snapshot per timestamp, so that
    duplicates of a single observation cannot overload a task.
    """
    series_hash = F.xxhash64(*keys)
    base_df = snapshots.withColumn(BORROWED, F.lit(False))
    num_tasks = math.ceil(snapshots.count() / ROWS_PER_TASK)
    hot_hashes = list(find_hot_keys(snapshots, series_hash, MIN_BUSY_ROWS, num_tasks))
    if not hot_hashes:
        return compute(_partition_by_series(base_df, keys, num_tasks))
    hot_df = base_df.filter(series_hash.isin(hot_hashes)).withColumn(
        SLICE, period_start(F.col("queried_at"), HOUR)
    )
    if not repeats:
        dedup_keys = (*keys, SLICE, "queried_at")
        hot_df = newest(hot_df, dedup_keys, hot_df.drop(*dedup_keys).columns)
    hot_timeline = Timeline(
        hot_df.unionByName(_borrowed(hot_df, keys, reach)), (*keys, SLICE)
    )
    regular_timeline = _partition_by_series(
        base_df.filter(~series_hash.isin(hot_hashes)), keys, num_tasks
    )
    return compute(regular_timeline).unionByName(compute(hot_timeline).drop(SLICE))


def _partition_by_series(
    df: DataFrame, keys: Sequence[str], num_tasks: int
) -> Timeline:
    """Build a timeline with one window partition per series.

    Adaptive query execution already keeps one task per core, so an explicit repartition is only
    needed when ``num_tasks`` exceeds the default parallelism.
    """
    needs_repartition = num_tasks > df.sparkSession.sparkContext.defaultParallelism
    return Timeline(df.repartition(num_tasks, *keys) if needs_repartition else df, keys)


def _borrowed(hours: DataFrame, keys: Sequence[str], reach: int) -> DataFrame:
    """Copy each hourly slice's boundary snapshots to other slices within ``reach`` timestamps."""
    hour_window = Window.partitionBy(*keys, SLICE)
    # Spark also applies the rank limit before the shuffle, so only boundary rows are shuffled.
    earliest_df, latest_df = (
        hours.withColumn(
            "rank", F.dense_rank().over(hour_window.orderBy(direction("queried_at")))
        )
        .filter(F.col("rank") <= reach)
        .drop("rank")
        for direction in (F.asc, F.desc)
    )
    neighbour_window = (
        Window.partitionBy(*keys).orderBy("queried_at").rowsBetween(-reach, reach)
    )
    return (
        earliest_df.unionByName(latest_df)
        .groupBy(*keys, "queried_at")
        .agg(F.max_by(F.struct(*hours.columns), "id").alias("newest"))
        .select("newest.*")
        .withColumn(
            "others",
            F.array_remove(F.collect_set(SLICE).over(neighbour_window), F.col(SLICE)),
        )
        .withColumns({SLICE: F.explode("others"), BORROWED: F.lit(True)})
        .drop("others")
    )
