"""Streaming jobs that maintain daily and weekly closing balances (closes)."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.distributed.checkpoints import checkpoint
from tidemark.distributed.newest import RECENCY_ORDER, hash_prefixed_keys, newest
from tidemark.functions.periods import (
    DAY,
    EPOCH,
    FIRST_MONDAY,
    WEEK,
    day_bucket,
    to_micros,
    period_start,
    shift_timestamp,
    utc_date,
)
from tidemark.operators.batches import incoming_snapshots
from tidemark.operators.closes import BY_SYMBOL
from tidemark.sources import schemas
from tidemark.streaming.base import (
    LAST_BATCH_KEY,
    StreamJob,
    first_deliveries,
    is_batch_applied,
    merge_once,
)
from tidemark.streaming.state import StatefulJob

GRAINS = {"day": DAY, "week": WEEK}
CLOSE_KEYS = ("grain", "bucket", *BY_SYMBOL)
CLOSE_COLUMNS = ("token_address", "balance", *RECENCY_ORDER)
CLOSE_SCHEMA = (
    "grain string, bucket timestamp, wallet string, symbol string, token_address string, "
    "balance decimal(37,18), queried_at timestamp, id bigint"
)
# Windows are closed up to the watermark, in epoch microseconds. Like Spark's, it starts at 0.
WATERMARK_KEY = "watermark"
INITIAL_WATERMARK = 0


class WindowedCloses(StatefulJob):
    """Daily and weekly closes, computed over tumbling event-time windows.

    The watermark trails the latest snapshot of previous batches by ``delay``, and a window closes
    once the watermark reaches its end. Spark's state store holds only ``open`` windows. When a
    window closes, its state is evicted and its rows move to the date-partitioned ``shut`` table.
    All pending files are processed in one micro-batch, so a backlog is never treated as late.

    A late snapshot always updates its day and week, rewriting their partitions of ``shut``.
    In this class the delay therefore affects only the cost, not the result.
    """

    def __init__(
        self, spark: SparkSession, folder: str, delay: timedelta = 2 * DAY
    ) -> None:
        super().__init__(spark, folder)
        if delay < timedelta(0) or delay.microseconds:
            raise ValueError(
                f"delay must be whole seconds and not negative, not {delay}"
            )
        self.delay = delay
        self.open = self.keyed_table("open", CLOSE_SCHEMA, CLOSE_KEYS)
        self.shut = self.table("shut", CLOSE_SCHEMA, dated_by="bucket")

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.select(*BY_SYMBOL, *CLOSE_COLUMNS)

    def track(self, df: DataFrame) -> DataFrame:
        """Return updated closes along with the raw snapshots, as the aggregation drops late rows."""
        watermarked_df = df.withWatermark("queried_at", _format_duration(self.delay))
        grain_dfs = (
            watermarked_df.select(
                "*",
                F.lit(grain).alias("grain"),
                _tumbling_window(duration).alias("period"),
            )
            for grain, duration in GRAINS.items()
        )
        windowed_df = reduce(DataFrame.union, grain_dfs)
        closes_df = newest(windowed_df, ("grain", "period", *BY_SYMBOL), CLOSE_COLUMNS)
        bucketed_df = closes_df.withColumn("bucket", F.col("period.start")).drop(
            "period"
        )
        return bucketed_df.unionByName(df, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        watermark = self.open.notes.get(WATERMARK_KEY, INITIAL_WATERMARK)
        changes_df = checkpoint(_get_open_closes_and_late_snapshots(batch, watermark))
        late_count, max_event_time = changes_df.agg(
            F.count_if("late"), F.unix_micros(F.max("queried_at"))
        ).first()
        if max_event_time is None or is_batch_applied(self.open, batch_id):
            return
        if late_count:
            self._take_late(changes_df.filter("late"))

        updates_df = changes_df.filter("NOT late").select(*self.open.schema.names)
        new_watermark = max(watermark, max_event_time - to_micros(self.delay))
        metadata = {LAST_BATCH_KEY: batch_id, WATERMARK_KEY: new_watermark}
        # Windows end only at midnight, so none can close while the watermark stays on the same day.
        if new_watermark // to_micros(DAY) == watermark // to_micros(DAY):
            self.open.put(updates_df, **metadata)
        else:
            self._move_ended(updates_df, _is_window_closed(new_watermark), metadata)

    def result(self) -> DataFrame:
        # An interruption between the two commits in _move_ended leaves a close in both tables.
        is_closed = _is_window_closed(
            self.open.notes.get(WATERMARK_KEY, INITIAL_WATERMARK)
        )
        return (
            self.shut.read().filter(is_closed).unionByName(self.open.read()).drop("id")
        )

    def _move_ended(
        self, updates_df: DataFrame, is_closed: Column, metadata: dict[str, int]
    ) -> None:
        current_df = (
            _get_latest_closes(self.open.read().union(updates_df))
            if self.open.exists
            else updates_df
        )
        self.shut.merge(current_df.filter(is_closed), self._newest_on_stored_dates)
        self.open.replace(current_df.filter(~is_closed), **metadata)

    def _newest_on_stored_dates(self, closes_df: DataFrame) -> DataFrame:
        """Deduplicate only dates already in ``shut``; closes move once, so the rest are unique."""
        partition_exists = (
            utc_date(F.col("bucket")).cast("string").isin(list(self.shut.dates))
        )
        return _get_latest_closes(closes_df.filter(partition_exists)).unionByName(
            closes_df.filter(~partition_exists)
        )

    def _take_late(self, late_df: DataFrame) -> None:
        self.shut.merge(late_df, _get_latest_closes)


class WatermarkedCloses(WindowedCloses):
    """Closes that are finalized once the watermark reaches the end of their window.

    A late snapshot is written to the ``too_late`` side table, once for each grain whose window has
    already closed.
    """

    def __init__(self, spark: SparkSession, folder: str, delay: timedelta) -> None:
        super().__init__(spark, folder, delay)
        self.too_late = self.table("too_late", CLOSE_SCHEMA, dated_by="queried_at")

    def _take_late(self, late_df: DataFrame) -> None:
        self.too_late.append_new(late_df, ["grain", "id"])


class SettledCloses(StreamJob):
    """Daily closes from insert batches, finalized once ``lateness`` has passed since end of day.

    Lateness is based on a batch's ``received_at``, so replays produce the same closes. Snapshots
    that exceed the allowed lateness are counted and written to the ``too_late`` side table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, lateness: timedelta = 2 * DAY
    ) -> None:
        super().__init__(spark, folder)
        if lateness < timedelta(0):
            raise ValueError(f"lateness must not be negative, not {lateness}")
        self.lateness = lateness
        self.closes = self.table(
            "closes",
            "wallet string, symbol string, day timestamp, accepted bigint, too_late bigint, close "
            "struct<queried_at timestamp, source_id bigint, ordinal int, balance decimal(37,18)>",
            dated_by="day",
        )
        self.too_late = self.table(
            "too_late",
            f"source_id bigint, ordinal int, received_at timestamp, {schemas.OBSERVATION}, "
            "balance decimal(37,18)",
            dated_by="received_at",
        )
        self.seen = self.table(
            "seen", "batch_id bigint, received_at timestamp", "received_at"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_late = F.col("received_at") > shift_timestamp(
            F.col("day"), DAY + self.lateness
        )
        close_struct = F.struct("queried_at", "source_id", "ordinal", "balance")
        with first_deliveries(batch, self.seen, "batch_id") as new_df:
            snapshots_df = incoming_snapshots(new_df).withColumn(
                "day", day_bucket(F.col("queried_at"))
            )
            partial_aggs_df = snapshots_df.withColumns(
                {
                    "accepted": (~is_late).cast("int"),
                    "too_late": is_late.cast("int"),
                    "close": F.when(~is_late, close_struct),
                }
            )
            self.too_late.append_new(
                snapshots_df.filter(is_late), ["source_id", "ordinal"]
            )
            merge_once(self.closes, partial_aggs_df, _merge_daily_aggregates, batch_id)

    def result(self) -> DataFrame:
        return self.closes.read().select(
            *BY_SYMBOL,
            "day",
            "close.balance",
            "close.queried_at",
            "accepted",
            "too_late",
        )


def _merge_daily_aggregates(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy(*hash_prefixed_keys((*BY_SYMBOL, "day"))).agg(
        F.sum("accepted").alias("accepted"),
        F.sum("too_late").alias("too_late"),
        F.max("close").alias("close"),
    )


def _format_duration(duration: timedelta) -> str:
    return f"{duration.total_seconds():.0f} seconds"


def _tumbling_window(duration: timedelta) -> Column:
    """Build a Monday-aligned tumbling window. By default Spark aligns to the epoch, a Thursday."""
    offset = (FIRST_MONDAY - EPOCH) % duration
    return F.window(
        "queried_at", _format_duration(duration), startTime=_format_duration(offset)
    )


def _is_window_closed(watermark: int) -> Column:
    duration_exprs = (
        F.when(F.col("grain") == grain, to_micros(duration))
        for grain, duration in GRAINS.items()
    )
    return F.unix_micros("bucket") + F.coalesce(*duration_exprs) <= watermark


def _get_open_closes_and_late_snapshots(batch: DataFrame, watermark: int) -> DataFrame:
    """Return the closes of open windows, plus each snapshot once per window it is ``late`` for.

    Spark's internal watermark never exceeds ``watermark``, so it drops no rows from open windows.
    """
    is_snapshot = F.col("grain").isNull()
    queried_at = F.col("queried_at")
    snapshot_windows = (
        F.struct(
            F.lit(grain).alias("grain"),
            period_start(queried_at, duration).alias("bucket"),
        )
        for grain, duration in GRAINS.items()
    )
    existing_window = F.array(F.struct("grain", "bucket"))
    windows = F.inline(
        F.when(is_snapshot, F.array(*snapshot_windows)).otherwise(existing_window)
    )
    windowed_df = batch.select(
        *BY_SYMBOL, *CLOSE_COLUMNS, is_snapshot.alias("late"), windows
    )
    return windowed_df.filter(F.col("late") == _is_window_closed(watermark))


def _get_latest_closes(candidates: DataFrame) -> DataFrame:
    return newest(candidates, CLOSE_KEYS, CLOSE_COLUMNS)
