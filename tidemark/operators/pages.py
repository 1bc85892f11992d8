"""Wallet page data: sections, yield cards, chart series and formatted reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import display
from tidemark.functions.amounts import zero
from tidemark.operators.closes import BY_SYMBOL, bucket_age, daily_and_weekly_closes
from tidemark.operators.history import filter_balances
from tidemark.operators.reports import change_columns

PAGE_DAYS = 31
PAGE_WEEKS = 8


def wallet_pages(snapshots: DataFrame, wallet: str | None = None) -> DataFrame:
    """Return one row per wallet with ``latest`` balances and ``weekly`` and ``daily`` reports.

    Each section is an array sorted by symbol; ``daily`` is then sorted by day descending.
    """
    current = F.col("balance")
    start_balance = F.col("week_start_balance")
    latest = F.struct("symbol", "balance", "queried_at")
    weekly = F.struct(
        "symbol",
        _weekly_start_or_zero().alias("previous_balance"),
        current.alias("current_balance"),
        (current - start_balance).alias("change"),
    )
    daily_by_symbol = _sorted_list(F.struct("symbol", "daily_rows"))
    return (
        _symbol_summaries(filter_balances(snapshots, wallet))
        .groupBy("wallet")
        .agg(
            _sorted_list(latest).alias("latest"),
            _sorted_list(F.when(start_balance.isNotNull(), weekly)).alias("weekly"),
            F.flatten(daily_by_symbol["daily_rows"]).alias("daily"),
        )
    )


def page_period_yield(snapshots: DataFrame, wallet: str | None = None) -> DataFrame:
    """Aggregate a page's report rows into one yield card per symbol and grain.

    Cards take their dates from the report rows, so they differ from the yield reports: a daily
    card is dated from its second close, a weekly card has the same start and end date, and the
    start balance is 0 when there is only one week.
    """
    daily = F.struct(
        F.lit("day").alias("grain"),
        F.col("first_report_day").alias("from_date"),
        F.col("last_day").alias("to_date"),
        F.col("day_start_balance").alias("start_balance"),
    )
    weekly = F.struct(
        F.lit("week").alias("grain"),
        F.col("first_week").alias("from_date"),
        F.col("first_week").alias("to_date"),
        _weekly_start_or_zero().alias("start_balance"),
    )
    return (
        _symbol_summaries(filter_balances(snapshots, wallet))
        .select(
            *BY_SYMBOL,
            F.inline(F.array(daily, weekly)),
            F.col("balance").alias("end_balance"),
        )
        .filter(F.col("from_date").isNotNull())
        .select("*", *change_columns(F.col("end_balance"), F.col("start_balance")))
    )


def chart_series(snapshots: DataFrame, wallet: str | None = None) -> DataFrame:
    """Return daily and weekly chart ``points`` per wallet and symbol, in chronological order."""
    y = F.col("balance").cast("double").alias("y")
    weekly_point = F.when(F.col("close_week"), F.struct(F.col("week").alias("x"), y))
    return (
        daily_and_weekly_closes(filter_balances(snapshots, wallet), ["balance"])
        .groupBy(*BY_SYMBOL)
        .agg(
            _sorted_list(F.struct(F.col("day").alias("x"), y)).alias("day"),
            _sorted_list(weekly_point).alias("week"),
        )
        .unpivot(list(BY_SYMBOL), ["day", "week"], "grain", "points")
    )


def format_weekly_report(report: DataFrame) -> DataFrame:
    """Format a weekly report for display."""
    week_text = display.format_date_range(F.col("week_start"), F.col("week_end"))
    return _format_report(report, week_text.alias("week_text"))


def format_daily_report(report: DataFrame) -> DataFrame:
    """Format a daily report for display."""
    return _format_report(report, display.format_date(F.col("day")).alias("day_text"))


def _format_report(report: DataFrame, period_text: Column) -> DataFrame:
    return report.select(
        *BY_SYMBOL,
        display.short_address(F.col("wallet")).alias("short_wallet"),
        period_text,
        display.format_amount(F.col("previous_balance")).alias("previous_text"),
        display.format_amount(F.col("current_balance")).alias("current_text"),
        display.change_text(F.col("change")).alias("change_text"),
        display.percent_text(F.col("change_percent")).alias("percent_text"),
        display.apy_text(F.col("apy")).alias("apy_text"),
    )


def _symbol_summaries(snapshots: DataFrame) -> DataFrame:
    """Compute all page fields per wallet and symbol in one scan and two shuffles.

    The latest ``balance`` is the symbol's end balance in every report that includes it. A report's
    columns are null for symbols it does not include.
    """
    balance = F.col("balance")
    series_window = Window.partitionBy(*BY_SYMBOL).orderBy("day")
    closes = (
        daily_and_weekly_closes(snapshots, ["balance", "queried_at"])
        .withColumns({"day_age": bucket_age("day"), "week_age": bucket_age("week")})
        .withColumn(
            "before",
            F.lag(F.when(F.col("day_age") <= PAGE_DAYS, balance)).over(series_window),
        )
    )
    is_report_day = F.col("before").isNotNull()
    report_day = F.when(is_report_day, F.col("day"))
    report_week = F.when(
        F.col("close_week") & (F.col("week_age") <= PAGE_WEEKS), F.col("week")
    )
    change = (balance - F.col("before")).alias("change")
    daily_row = F.struct("symbol", "day", balance.alias("current_balance"), change)
    return closes.groupBy(*BY_SYMBOL).agg(
        F.max_by(balance, "day").alias("balance"),
        F.max("queried_at").alias("queried_at"),
        F.min(report_day).alias("first_report_day"),
        F.max("day").alias("last_day"),
        F.min_by("before", report_day).alias("day_start_balance"),
        F.reverse(_sorted_list(F.when(is_report_day, daily_row))).alias("daily_rows"),
        F.min(report_week).alias("first_week"),
        F.max(report_week).alias("last_week"),
        F.min_by(balance, report_week).alias("week_start_balance"),
    )


def _weekly_start_or_zero() -> Column:
    has_multiple_closes = F.col("first_week") < F.col("last_week")
    return F.when(has_multiple_closes, F.col("week_start_balance")).otherwise(zero())


def _sorted_list(element: Column) -> Column:
    return F.sort_array(F.collect_list(element))
