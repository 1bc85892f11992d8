"""Responses to recorded API read requests and analyst balance lookups."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import lookups, requests
from tidemark.plans.defaults import NOW
from tidemark.sources.inputs import read_input, read_inputs


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's status code, first validation error and parsed size parameter."""
    validated_df = requests.bind_requests(read_input(spark, data_dir, "api_requests"))
    return validated_df.select("request_id", "status", "problem", "bound_size")


def answer_history_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response rows for each history or wallet search request."""
    return requests.answer_history_requests(
        *read_inputs(spark, data_dir, "api_requests", "balances")
    )


def answer_balance_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response rows for each latest, daily or weekly balance request."""
    requests_df, snapshots_df = read_inputs(spark, data_dir, "api_requests", "balances")
    return requests.answer_balance_requests(requests_df, snapshots_df)


def answer_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows for each daily or weekly report request, numbered in response order."""
    requests_df, snapshots_df = read_inputs(spark, data_dir, "api_requests", "balances")
    return requests.answer_report_requests(requests_df, snapshots_df)


def answer_daily_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response rows for each daily report request."""
    requests_df, snapshots_df = read_inputs(spark, data_dir, "api_requests", "balances")
    return requests.answer_daily_report_requests(requests_df, snapshots_df)


def answer_weekly_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response rows for each weekly report request."""
    requests_df, snapshots_df = read_inputs(spark, data_dir, "api_requests", "balances")
    return requests.answer_weekly_report_requests(requests_df, snapshots_df)


def answer_yield_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response rows for each daily or weekly yield request."""
    return requests.answer_yield_requests(
        *read_inputs(spark, data_dir, "api_requests", "balances")
    )


def point_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest balance for each point lookup, as of its timestamp if one is given."""
    return lookups.point_lookups(
        *read_inputs(spark, data_dir, "balance_lookups", "balances")
    )


def token_history(
    spark: SparkSession, data_dir: str, now: datetime = NOW, days: int = 7
) -> DataFrame:
    """Return the last ``days`` days of balance history for each lookup's wallet and token."""
    lookups_df, snapshots_df = read_inputs(
        spark, data_dir, "balance_lookups", "balances"
    )
    return lookups.history_lookups(lookups_df, snapshots_df, now, days)


def wallet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all snapshots matching each lookup's wallet and time range."""
    return lookups.range_lookups(
        *read_inputs(spark, data_dir, "balance_lookups", "balances")
    )
