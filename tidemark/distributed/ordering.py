"""Ranks and running totals within groups of any size.

A window partitioned by key sends all of a key's rows to one task. This module instead
range-partitions the rows by ``(key, order)`` into slices of roughly equal size. Each slice is
processed independently, and only one summary row per key and slice is exchanged.

``keys`` must be non-null, and ``order`` must be unique within each key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.distributed.checkpoints import checkpoint

SLICE, PLACE = "_slice", "_place"
# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
ROW_BITS = 33

Order = Sequence[Column | str]


def sliced(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Sort ``rows`` by ``(keys, order)``, adding a partition ID (``SLICE``) and row ID (``PLACE``).

    Row IDs increase monotonically and are consecutive within a slice.
    """
    sorted_df = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    # Spark samples the range boundaries, so checkpoint to keep them stable when rows are reused.
    indexed_df = checkpoint(
        sorted_df.withColumn(PLACE, F.monotonically_increasing_id())
    )
    return indexed_df.withColumn(SLICE, F.shiftright(PLACE, ROW_BITS).cast("int"))


def spans(sliced_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row ID range for each key and slice in the output of ``sliced``.

    A span covers ``rows`` row IDs starting at ``first_place``. ``rows_before`` is the key's row
    count in preceding slices, and ``count`` is its total row count.
    """
    key_window = Window.partitionBy(*keys)
    return (
        sliced_df.groupBy(*keys, SLICE)
        .agg(F.min(PLACE).alias("first_place"), F.count("*").alias("rows"))
        .withColumn(
            "rows_before", F.sum("rows").over(key_window.orderBy(SLICE)) - F.col("rows")
        )
        .withColumn("count", F.sum("rows").over(key_window))
        .drop(SLICE)
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    agg_fn: Callable[[str], Column],
    **values: Column,
) -> DataFrame:
    """Add a running aggregate per key for each named value, up to and including the current row.

    ``agg_fn`` must be able to merge its own partial results, like ``F.sum``, ``F.min`` or ``F.max``.
    """
    sliced_df = sliced(rows, keys, order).withColumns(values)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        sliced_df.groupBy(*keys, SLICE)
        .agg(*(agg_fn(name).alias(name) for name in values))
        .select(
            *keys,
            SLICE,
            *(agg_fn(name).over(preceding_window).alias(name) for name in values),
        )
        .dropna(how="all", subset=list(values))
    )
    running_window = (
        Window.partitionBy(*keys, SLICE)
        .orderBy(F.asc_nulls_first(PLACE))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sliced_df.unionByName(prefix_aggregates, allowMissingColumns=True)
        .repartitionById(_slice_count(sliced_df), F.col(SLICE))
        .withColumns({name: agg_fn(name).over(running_window) for name in values})
        .filter(F.col(PLACE).isNotNull())
        .drop(SLICE, PLACE)
    )


def _slice_count(sliced_df: DataFrame) -> int:
    """Count the slices. One partition per slice avoids hash collisions among a few large groups."""
    return max(sliced_df.rdd.getNumPartitions(), 1)
