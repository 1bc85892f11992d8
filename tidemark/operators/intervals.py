"""Balance validity intervals (SCD Type 2 history) and time-weighted averages."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.distributed.timelines import BORROWED, Timeline, apply_over_timelines
from tidemark.functions.periods import DAY, to_micros, utc_date
from tidemark.operators.closes import BY_TOKEN

INTERVAL_SCHEMA = (
    "wallet string, token_address string, valid_from timestamp, valid_to timestamp, "
    "last_seen timestamp, balance decimal(37,18), observations bigint"
)


def balance_intervals(snapshots: DataFrame) -> DataFrame:
    """Collapse consecutive equal balances in each series into validity intervals.

    An interval runs from its first snapshot to the start of the next interval; the last is
    open-ended. Time gaps do not close an interval. Snapshots with the same timestamp are
    deduplicated, keeping the last one stored.
    """
    balances = snapshots.select(*BY_TOKEN, "queried_at", "id", "balance")
    return apply_over_timelines(
        balances, BY_TOKEN, reach=1, compute=_constant_balance_intervals, repeats=False
    ).drop("at_edge")


def time_weighted_balances(snapshots: DataFrame) -> DataFrame:
    """Compute the time-weighted average balance per series and UTC month.

    A balance is valid from its snapshot to the next, however long the gap, so the final snapshot
    has no weight. Snapshots with the same timestamp are deduplicated, keeping the last one stored.
    The weighted sums are exact, so row order and polls that repeat a balance do not affect them.
    """
    balances = snapshots.select(*BY_TOKEN, "queried_at", "id", "balance")
    intervals = apply_over_timelines(
        balances, BY_TOKEN, reach=1, compute=_snapshot_intervals, repeats=False
    )
    closed_intervals = intervals.dropna(subset="valid_to")
    start_micros = F.unix_micros("valid_from")
    end_micros = F.unix_micros("valid_to")
    balance = F.col("balance")
    month_start, month_end = (
        _month_start(F.col("number") + offset) for offset in (0, 1)
    )
    overlap_micros = F.least(end_micros, month_end) - F.greatest(
        start_micros, month_start
    )

    # Weight the integer and fractional parts separately so the products fit in decimal precision.
    fraction = (balance % F.lit(Decimal(1))).cast("decimal(18,18)")
    parts = ((balance - fraction).cast("decimal(19,0)"), fraction)
    weight = F.col("weight")
    weighted_sum = sum(
        F.sum(part * weight.cast("decimal(13,0)")).cast("double") for part in parts
    )
    return (
        closed_intervals.withColumn(
            "number",
            F.explode(
                F.sequence(_epoch_month(start_micros), _epoch_month(end_micros - 1))
            ),
        )
        .withColumn("weight", overlap_micros)
        .groupBy(*BY_TOKEN, F.timestamp_micros(month_start).alias("month"))
        .agg(
            F.sum(weight).alias("covered_micros"),
            (weighted_sum / F.sum(weight)).alias("average_balance"),
            F.min(balance).alias("min_balance"),
            F.max(balance).alias("max_balance"),
        )
    )


def _epoch_month(epoch_micros: Column) -> Column:
    """Convert epoch microseconds to the number of UTC months since January 1970."""
    date = utc_date(F.timestamp_micros(epoch_micros))
    return (F.year(date) - 1970) * 12 + F.month(date) - 1


def _month_start(epoch_month: Column) -> Column:
    first_day = F.add_months(F.date_from_unix_date(F.lit(0)), epoch_month)
    return F.unix_date(first_day).cast("bigint") * to_micros(DAY)


def _snapshot_intervals(timeline: Timeline) -> DataFrame:
    """Convert each deduplicated snapshot to an interval that is valid until the next snapshot."""
    return (
        timeline.rows.withColumn(
            "valid_to", F.lead("queried_at").over(timeline.in_order)
        )
        .filter(~F.col(BORROWED) & ~F.col("valid_to").eqNullSafe(F.col("queried_at")))
        .select(
            *timeline.groups,
            F.col("queried_at").alias("valid_from"),
            "valid_to",
            F.col("queried_at").alias("last_seen"),
            "balance",
            F.lit(1).alias("observations"),
        )
    )


def _constant_balance_intervals(timeline: Timeline) -> DataFrame:
    """Merge equal-balance intervals within slices, then only boundary intervals across slices."""
    merged = _merge_adjacent_intervals(_snapshot_intervals(timeline), timeline.groups)
    if not timeline.is_cut:
        return merged
    # A slice's interior intervals are complete, so each gets its own group and passes through.
    regrouped = merged.withColumn(
        "own_group", F.when(~F.col("at_edge"), F.col("valid_from"))
    )
    return _merge_adjacent_intervals(regrouped, (*BY_TOKEN, "own_group")).drop(
        "own_group"
    )


def _merge_adjacent_intervals(
    intervals: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Merge contiguous intervals with the same balance within each group.

    The first and last merged intervals of each group are flagged ``at_edge``.
    """
    group_window = Window.partitionBy(*group_keys).orderBy("valid_from")
    previous_end = F.lag("valid_to").over(group_window)
    next_start = F.lead("valid_from").over(group_window)
    extends_previous = previous_end.eqNullSafe(F.col("valid_from")) & (
        F.lag("balance").over(group_window) == F.col("balance")
    )
    at_edge = previous_end.isNull() | next_start.isNull()
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        intervals.withColumns({"begins": ~extends_previous, "at_edge": at_edge})
        .withColumn("streak", F.count_if("begins").over(running_window))
        .groupBy(*group_keys, "streak")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.max("last_seen").alias("last_seen"),
            F.any_value("balance").alias("balance"),
            F.sum("observations").alias("observations"),
            F.bool_or("at_edge").alias("at_edge"),
        )
        .drop("streak")
    )
