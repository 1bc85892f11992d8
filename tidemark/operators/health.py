"""Single-row service status summaries: last run, dashboard and health check."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.distributed.joins import combine_summaries
from tidemark.functions.periods import to_utc
from tidemark.operators.endpoints import healthy_endpoint_counts
from tidemark.schedule import Schedule

OK, DEGRADED, ERROR = "ok", "degraded", "error"


def feed_status(
    last_poll_at: Column, last_poll_ok: Column, now: datetime, schedule: Schedule
) -> Column:
    """Return ``degraded`` if the last poll failed or is overdue, else ``ok`` (even if unpolled)."""
    is_overdue = last_poll_at < to_utc(now) - schedule.patience
    return F.when(~last_poll_ok | is_overdue, DEGRADED).otherwise(OK)


def last_finished_run(runs: DataFrame) -> DataFrame:
    """Return one row with ``last_run_at`` and ``last_run_ok`` of the last finished run.

    Both are null if no run has finished.
    """
    finished = runs.filter(F.col("finished_at").isNotNull())
    latest_run = F.max(F.struct("finished_at", "run_id", "succeeded"))
    return finished.agg(
        latest_run["finished_at"].alias("last_run_at"),
        latest_run["succeeded"].alias("last_run_ok"),
    )


def last_run(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Return ``last_finished_run``, falling back to the latest snapshot as a successful run.

    If there are no snapshots either, ``last_run_at`` is null and ``last_run_ok`` is false.
    """
    latest_snapshot = snapshots.agg(F.max("queried_at").alias("last_query"))
    latest_run = combine_summaries(last_finished_run(runs), latest_snapshot).select(
        *_last_run_with_fallback()
    )
    return latest_run.fillna({"last_run_ok": False})


def dashboard_summary(
    snapshots: DataFrame,
    runs: DataFrame,
    now: datetime,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Return the feed status, last run, and distinct wallet and symbol counts.

    Without a ``schedule`` no run is expected, so the status is ``ok``.
    """
    series = snapshots.groupBy("wallet", "symbol").agg(
        F.max("queried_at").alias("last_query")
    )
    counts = series.agg(
        F.count_distinct("wallet").alias("wallet_count"),
        F.count_distinct("symbol").alias("token_count"),
        F.max("last_query").alias("last_query"),
    )
    status = F.lit(OK) if schedule is None else _run_status(now, schedule)
    return combine_summaries(last_finished_run(runs), counts).select(
        status.alias("status"),
        *_last_run_with_fallback(),
        "wallet_count",
        "token_count"
    )


def health_check(
    calls: DataFrame,
    endpoints: DataFrame,
    runs: DataFrame,
    now: datetime,
    schedule: Schedule,
) -> DataFrame:
    """Report overall health as the worse of the RPC and scheduler statuses.

    The status is ``error`` only if no endpoint is healthy. Failed, overdue or skipped runs are
    ``degraded``.
    """
    healthy_count = F.col("healthy_endpoints")
    rpc_status = (
        F.when(healthy_count == 0, ERROR)
        .when(healthy_count == F.col("total_endpoints"), OK)
        .otherwise(DEGRADED)
    )
    has_skipped_run = F.col("last_start") < schedule.latest_overdue(now)
    daemon_status = F.when(has_skipped_run, DEGRADED).otherwise(
        _run_status(now, schedule)
    )
    metrics = combine_summaries(
        healthy_endpoint_counts(calls, endpoints),
        last_finished_run(runs),
        runs.agg(F.max("run_at").alias("last_start")),
    )
    return metrics.select(
        F.when(rpc_status == OK, daemon_status).otherwise(rpc_status).alias("status"),
        rpc_status.alias("rpc_status"),
        "healthy_endpoints",
        "total_endpoints",
        daemon_status.alias("daemon_status"),
        "last_run_at",
        "last_run_ok",
    )


def _run_status(now: datetime, schedule: Schedule) -> Column:
    return feed_status(F.col("last_run_at"), F.col("last_run_ok"), now, schedule)


def _last_run_with_fallback() -> list[Column]:
    has_snapshots = F.when(F.col("last_query").isNotNull(), True)
    return [
        F.coalesce("last_run_at", "last_query").alias("last_run_at"),
        F.coalesce("last_run_ok", has_snapshots).alias("last_run_ok"),
    ]
