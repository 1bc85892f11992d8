"""Health, outage and latency metrics per RPC endpoint, derived from the call log.

A call failed if it has an error. Malformed responses are attributed to the contract, not the
endpoint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.distributed.ordering import with_running_aggregates
from tidemark.operators.polls import last_error
from tidemark.operators.watchlist import get_valid_endpoints

CALL_ORDER = ("called_at", "call_id")
LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error of percentile_approx is at most 1 / LATENCY_ACCURACY.
LATENCY_ACCURACY = 2000


def endpoint_health(calls: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return the error rate and last error of every configured or called endpoint.

    An endpoint is healthy unless its last call failed, so one with no calls counts as healthy.
    """
    call_stats = (
        _deduplicate_node_calls(calls, "called_at", "error")
        .groupBy("endpoint")
        .agg(
            F.count("*").alias("calls"),
            F.count("error").alias("failures"),
            F.max(F.struct(*CALL_ORDER, F.col("error").isNull().alias("ok"))).alias(
                "last_call"
            ),
            last_error().alias("last_error"),
        )
    )
    return call_stats.join(get_valid_endpoints(endpoints), "endpoint", "full").select(
        "endpoint",
        F.col("priority").isNotNull().alias("configured"),
        F.coalesce("last_call.ok", F.lit(True)).alias("healthy"),
        F.coalesce("calls", F.lit(0)).alias("calls"),
        F.coalesce("failures", F.lit(0)).alias("failures"),
        (call_stats["failures"] / call_stats["calls"]).alias("error_rate"),
        F.col("last_call.called_at").alias("last_called_at"),
        "last_error",
    )


def healthy_endpoint_counts(calls: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return one row with the healthy and total counts of configured endpoints."""
    last_call = F.max(F.struct(*CALL_ORDER, F.col("error").isNull().alias("ok")))
    last_outcomes = calls.groupBy("endpoint").agg(last_call["ok"].alias("ok"))
    return (
        get_valid_endpoints(endpoints)
        .join(last_outcomes, "endpoint", "left")
        .agg(
            F.count_if(F.coalesce("ok", F.lit(True))).alias("healthy_endpoints"),
            F.count("*").alias("total_endpoints"),
        )
    )


def endpoint_outages(calls: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find streaks of at least ``min_failures`` consecutive failed calls per endpoint.

    This is a gaps-and-islands query: a streak's failures and the success that ends it have the same
    number of preceding successes, so that running count serves as the streak ID.
    """
    outcomes = calls.withColumn("failed", F.col("error").isNotNull()).withColumn(
        "wallet_hit", F.when(F.col("failed"), F.lower("wallet"))
    )
    failed = F.col("failed")
    success = (~failed).cast("int")
    running_counts = with_running_aggregates(
        _deduplicate_node_calls(outcomes, "called_at", "failed", "wallet_hit"),
        ["endpoint"],
        CALL_ORDER,
        F.sum,
        calls_so_far=F.lit(1),
        successes_so_far=success,
    )
    return (
        running_counts.groupBy(
            "endpoint", (F.col("successes_so_far") - success).alias("streak")
        )
        .agg(
            F.min_by("call_id", "calls_so_far").alias("first_call_id"),
            F.min("called_at").alias("started_at"),
            F.max(F.when(failed, F.col("called_at"))).alias("last_failed_at"),
            F.max(F.when(~failed, F.col("called_at"))).alias("recovered_at"),
            F.count_if(failed).alias("failed_calls"),
            F.count_distinct("wallet_hit").alias("wallets"),
        )
        .filter(F.col("failed_calls") >= max(min_failures, 1))
        .drop("streak")
    )


def call_latency(calls: DataFrame) -> DataFrame:
    """Compute approximate latency percentiles per endpoint and method, including failed calls."""
    percentiles = F.percentile_approx(
        "latency_ms", [*LATENCY_QUANTILES.values()], LATENCY_ACCURACY
    )
    return (
        _deduplicate_node_calls(
            calls.filter(F.col("latency_ms").isNotNull()), "method", "latency_ms"
        )
        .groupBy("endpoint", "method")
        .agg(
            F.count("*").alias("calls"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(LATENCY_QUANTILES)
            ),
            F.max("latency_ms").alias("max_ms"),
        )
    )


def _deduplicate_node_calls(calls: DataFrame, *columns: str) -> DataFrame:
    """Keep calls that reached an endpoint and deduplicate redelivered records."""
    endpoint_calls = calls.filter(F.col("endpoint").isNotNull())
    return endpoint_calls.select("call_id", "endpoint", *columns).distinct()
