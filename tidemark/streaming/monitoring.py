"""Streaming feed monitoring: polling sessions per wallet and error rates per node."""

from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.periods import MINUTE, to_micros, period_start
from tidemark.operators.feed import merge_sessions, partial_sessions
from tidemark.schedule import Schedule
from tidemark.streaming.base import StreamJob, first_deliveries, merge_once
from tidemark.streaming.state import SIGN_COLUMN, StatefulJob, stream_state_changes


class PollingSession(NamedTuple):
    """A period of continuous polling."""

    first_query: int
    last_query: int
    records: int


class FeedSessions(StatefulJob):
    """Sessionizes each wallet's polls, splitting on gaps longer than twice the ``interval``.

    A late snapshot can merge two stored sessions, which Spark's session windows cannot retract.
    The state therefore holds each wallet's sessions, and a change replaces them all in the table.
    """

    combines = False

    def __init__(self, spark: SparkSession, folder: str, interval: timedelta) -> None:
        super().__init__(spark, folder)
        self.longest_pause = Schedule(interval).patience
        self.sessions = self.keyed_table(
            "sessions",
            "wallet string, first_query timestamp, last_query timestamp, records bigint",
            ["wallet"],
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.select("wallet", "queried_at")

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return merge_sessions(
            partial_sessions(batch_df, self.longest_pause), self.longest_pause
        )

    def track(self, df: DataFrame) -> DataFrame:
        merge_fn = partial(_merge_sessions, longest_pause=to_micros(self.longest_pause))
        return stream_state_changes(df, ["wallet"], PollingSession, merge_fn)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sessions.put(batch_df.filter(F.col(SIGN_COLUMN) > 0))

    def result(self) -> DataFrame:
        return self.sessions.read()


class EndpointErrors(StreamJob):
    """Tracks error rate and max latency per node over five-minute windows sliding every minute."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.figures = self.table(
            "figures",
            "endpoint string, period_start timestamp, calls bigint, failures bigint, "
            "error_rate double, max_latency_ms int",
            dated_by="period_start",
        )
        self.seen = self.table(
            "seen", "call_id bigint, called_at timestamp", "called_at"
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        failed = F.col("error").isNotNull().alias("failed")
        endpoint_calls = df.filter(F.col("endpoint").isNotNull())
        return endpoint_calls.select(
            "call_id", "called_at", "endpoint", "latency_ms", failed
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with first_deliveries(batch_df, self.seen, "call_id") as deduplicated:
            minute = period_start(F.col("called_at"), MINUTE).alias("minute")
            per_minute = deduplicated.groupBy("endpoint", minute).agg(
                F.count("*").alias("calls"),
                F.count_if("failed").alias("failures"),
                F.avg(F.col("failed").cast("int")).alias("error_rate"),
                F.max("latency_ms").alias("max_latency_ms"),
            )
            window_start = F.window("minute", "5 minutes", "1 minute")["start"]
            merge_once(
                self.figures,
                per_minute.withColumn("period_start", window_start),
                _merge_endpoint_metrics,
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.figures.read()


def _merge_sessions(
    sessions: list[PollingSession], longest_pause: int
) -> list[PollingSession]:
    merged: list[PollingSession] = []
    for start, end, records in sorted(sessions):
        if merged and start - merged[-1].last_query <= longest_pause:
            start, previous_end, previous_records = merged.pop()
            end = max(end, previous_end)
            records = records + previous_records
        merged.append(PollingSession(start, end, records))
    return merged


def _merge_endpoint_metrics(figures: DataFrame) -> DataFrame:
    return figures.groupBy("endpoint", "period_start").agg(
        F.sum("calls").alias("calls"),
        F.sum("failures").alias("failures"),
        (F.sum("failures") / F.sum("calls")).alias("error_rate"),
        F.max("max_latency_ms").alias("max_latency_ms"),
    )
