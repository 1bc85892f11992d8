"""Incremental reports that compare closing balances, recomputing only what a batch can affect."""

from datetime import date
from decimal import Decimal
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.distributed.newest import RECENCY_ORDER, newest
from tidemark.functions.periods import DAY, day_bucket, utc_date, week_bucket
from tidemark.operators import reports
from tidemark.operators.batches import incoming_snapshots, stored_snapshots, winners
from tidemark.operators.closes import BY_SYMBOL, BY_TOKEN, recent_buckets
from tidemark.operators.moves import close_alerts
from tidemark.streaming.base import StreamJob
from tidemark.streaming.state import SIGN_COLUMN, StatefulJob, stream_state_changes


class WeeklyClose(NamedTuple):
    """A candidate for a wallet's weekly close. The last in sort order per symbol and week wins."""

    symbol: str
    bucket: int
    queried_at: int
    incoming: bool
    source_id: int
    ordinal: int
    token_address: str
    balance: Decimal


class WeeklyReport(StatefulJob):
    """Maintains the week-over-week report, seeded from history and updated by insert batches.

    Weeks are only ever added to a wallet, so a week that drops out of its most recent ones can
    never return. The state therefore holds only the closes that the report uses.
    """

    combines = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        weeks: int = reports.DEFAULT_REPORT_WEEKS,
    ) -> None:
        super().__init__(spark, folder)
        self.weeks = reports.validate_size("weeks", weeks, reports.ALLOWED_WEEKS)
        self.report = self.keyed_table(
            "report",
            "wallet string, symbol string, week_start timestamp, week_end timestamp, "
            "current_balance decimal(37,18), previous_balance decimal(37,18), "
            "change decimal(38,18), change_percent double",
            ["wallet"],
        )

    def seed(self, snapshots: DataFrame) -> None:
        """Stage the stored history as the job's initial input. Later calls have no effect."""
        self.inbox.deliver(
            "history", self.reduce(_with_week_bucket(stored_snapshots(snapshots)))
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return _with_week_bucket(incoming_snapshots(df)).select(
            "wallet", *WeeklyClose._fields
        )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return recent_buckets(winners(batch_df, (*BY_SYMBOL, "bucket")), self.weeks)

    def track(self, df: DataFrame) -> DataFrame:
        return stream_state_changes(
            df,
            ["wallet"],
            WeeklyClose,
            partial(_retain_recent_closes, weeks=self.weeks),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.report.put(
            reports.compare_weekly_closes(batch_df.filter(F.col(SIGN_COLUMN) > 0))
        )

    def result(self) -> DataFrame:
        return self.report.read()


class MoveAlerts(StreamJob):
    """Flags daily closes that differ from the previous day's by more than 10%.

    A changed close affects the alerts for its own day and the next, so both days are recomputed,
    which can insert, update or delete alerts.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        key_schema = "wallet string, token_address string, day timestamp"
        self.closes = self.table(
            "closes",
            f"{key_schema}, balance decimal(37,18), queried_at timestamp, id bigint",
            dated_by="day",
        )
        self.alerts = self.table(
            "alerts",
            f"{key_schema}, current_balance decimal(37,18), previous_balance decimal(37,18), "
            "change_percent double",
            dated_by="day",
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        daily = df.withColumn("day", day_bucket(F.col("queried_at")))
        return daily.select(*self.closes.schema.names)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.closes.merge(batch_df, _get_daily_closes)
        affected_dates = _with_adjacent_dates(
            set(self.closes.dates_of(batch_df) or ()), days=1
        )
        closes = self.closes.read(_with_adjacent_dates(affected_dates, days=-1))
        is_affected = utc_date(F.col("day")).cast("string").isin(sorted(affected_dates))
        self.alerts.replace(close_alerts(closes).filter(is_affected), affected_dates)

    def result(self) -> DataFrame:
        return self.alerts.read()


def _retain_recent_closes(closes: list[WeeklyClose], weeks: int) -> list[WeeklyClose]:
    recent_weeks = sorted({close.bucket for close in closes})[-weeks:]
    latest_closes = {(close.symbol, close.bucket): close for close in sorted(closes)}
    return [close for close in latest_closes.values() if close.bucket in recent_weeks]


def _with_week_bucket(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("bucket", week_bucket(F.col("queried_at")))


def _get_daily_closes(snapshots: DataFrame) -> DataFrame:
    return newest(snapshots, (*BY_TOKEN, "day"), ("balance", *RECENCY_ORDER))


def _with_adjacent_dates(dates: set[str], days: int) -> set[str]:
    return dates | {(date.fromisoformat(day) + days * DAY).isoformat() for day in dates}
