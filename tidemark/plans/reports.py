"""Balances, reports and page data, optionally filtered to a single wallet."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.distributed.checkpoints import new_checkpoint_path
from tidemark.jobs.publishing import ReportSet
from tidemark.operators import closes, pages, reports
from tidemark.sources.inputs import read_input
from tidemark.sources.json_lines import export_json, read_exported


def latest_balances(
    spark: SparkSession, data_dir: str, wallet: str | None = None
) -> DataFrame:
    """Return the latest balance per wallet and symbol."""
    return closes.latest_balances(read_input(spark, data_dir, "balances"), wallet)


def latest_by_token(
    spark: SparkSession, data_dir: str, wallet: str | None = None
) -> DataFrame:
    """Return the latest balance per wallet and token address."""
    return closes.latest_by_token(read_input(spark, data_dir, "balances"), wallet)


def daily_balances(
    spark: SparkSession, data_dir: str, wallet: str | None = None
) -> DataFrame:
    """Return daily closing balances per wallet and symbol."""
    return closes.daily_balances(read_input(spark, data_dir, "balances"), wallet)


def weekly_balances(
    spark: SparkSession, data_dir: str, wallet: str | None = None
) -> DataFrame:
    """Return weekly closing balances per wallet and symbol."""
    return closes.weekly_balances(read_input(spark, data_dir, "balances"), wallet)


def weekly_report(
    spark: SparkSession,
    data_dir: str,
    weeks: int = reports.DEFAULT_REPORT_WEEKS,
    wallet: str | None = None,
) -> DataFrame:
    """Compute change, average daily change and APY from first to last recent weekly close."""
    return reports.weekly_report(read_input(spark, data_dir, "balances"), weeks, wallet)


def daily_report(
    spark: SparkSession,
    data_dir: str,
    days: int = reports.DEFAULT_DAYS,
    wallet: str | None = None,
) -> DataFrame:
    """Compute change, percent change and APY between consecutive recent daily closes."""
    return reports.daily_report(read_input(spark, data_dir, "balances"), days, wallet)


def weekly_yield(
    spark: SparkSession,
    data_dir: str,
    weeks: int = reports.DEFAULT_YIELD_WEEKS,
    wallet: str | None = None,
) -> DataFrame:
    """Compute the total balance change over each wallet's most recent weeks with data."""
    return reports.weekly_yield(read_input(spark, data_dir, "balances"), weeks, wallet)


def daily_yield(
    spark: SparkSession,
    data_dir: str,
    days: int = reports.DEFAULT_DAYS,
    wallet: str | None = None,
) -> DataFrame:
    """Compute the total balance change over each wallet's most recent days with data."""
    return reports.daily_yield(read_input(spark, data_dir, "balances"), days, wallet)


def wallet_pages(
    spark: SparkSession,
    data_dir: str,
    wallet: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export one JSON document per wallet with its balances and daily and weekly reports."""
    output = output or new_checkpoint_path(spark, "wallet-pages")
    pages_df = pages.wallet_pages(read_input(spark, data_dir, "balances"), wallet)
    export_json(pages_df, output)
    return read_exported(spark, output, like=pages_df)


def chart_series(
    spark: SparkSession, data_dir: str, wallet: str | None = None
) -> DataFrame:
    """Return daily and weekly balance time series for charting."""
    return pages.chart_series(read_input(spark, data_dir, "balances"), wallet)


def page_period_yield(
    spark: SparkSession, data_dir: str, wallet: str | None = None
) -> DataFrame:
    """Return the data for the yield cards on a wallet's page."""
    return pages.page_period_yield(read_input(spark, data_dir, "balances"), wallet)


def weekly_report_display(
    spark: SparkSession,
    data_dir: str,
    weeks: int = pages.PAGE_WEEKS,
    wallet: str | None = None,
) -> DataFrame:
    """Format the weekly report as plain text."""
    return pages.format_weekly_report(weekly_report(spark, data_dir, weeks, wallet))


def daily_report_display(
    spark: SparkSession,
    data_dir: str,
    days: int = pages.PAGE_DAYS,
    wallet: str | None = None,
) -> DataFrame:
    """Format the daily report as plain text."""
    return pages.format_daily_report(daily_report(spark, data_dir, days, wallet))


def publish_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the daily closes, publish all eight reports from them, and return control totals."""
    report_set = ReportSet(spark, output or new_checkpoint_path(spark, "reports"))
    report_set.publish(read_input(spark, data_dir, "balances"))
    return report_set.control_figures()
