"""Formatting of addresses, dates, amounts and percentages for display and JSON output."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.amounts import fixed_text
from tidemark.functions.periods import to_utc_ntz

DISPLAY_DECIMAL_PLACES = 6


def short_address(address: Column) -> Column:
    """Abbreviate an address longer than 12 characters to its first 6 and last 4."""
    abbreviated = F.concat(
        F.substring(address, 1, 6), F.lit("..."), F.substring(address, -4, 4)
    )
    return F.when(F.length(address) > 12, abbreviated).otherwise(address)


def format_amount(amount: Column) -> Column:
    """Format an amount, rounded half away from zero to 6 decimal places."""
    return fixed_text(F.round(amount, DISPLAY_DECIMAL_PLACES))


def change_text(change: Column) -> Column:
    """Format like ``format_amount``, with the sign of the unrounded change (none if exactly 0)."""
    return F.concat(_sign(change), F.ltrim(format_amount(change), F.lit("-")))


def percent_text(percent: Column) -> Column:
    """Format a signed percentage with 2 decimal places."""
    return F.concat(_sign(percent), F.format_string("%.2f%%", F.abs(percent)))


def apy_text(apy: Column) -> Column:
    """Format a positive APY with 2 decimal places; otherwise return an em dash."""
    return F.when(apy > 0, F.format_string("%.2f%%", apy)).otherwise("\N{EM DASH}")


def format_date(timestamp: Column) -> Column:
    """Format a timestamp as a UTC date, e.g. ``Jan 12, 2026``."""
    return _format_utc(timestamp, "MMM d, yyyy")


def format_date_range(start: Column, end: Column) -> Column:
    """Format a UTC date range with an en dash, showing the year only on the end date."""
    return F.concat(
        _format_utc(start, "MMM d"), F.lit(" \N{EN DASH} "), format_date(end)
    )


def instant_text(timestamp: Column) -> Column:
    """Format a timestamp as RFC 3339 in UTC, without trailing zeros in the fractional seconds."""
    utc_str = to_utc_ntz(timestamp).cast("string")
    return F.concat(F.replace(utc_str, F.lit(" "), F.lit("T")), F.lit("Z"))


def _format_utc(timestamp: Column, pattern: str) -> Column:
    return F.date_format(to_utc_ntz(timestamp), pattern)


def _sign(number: Column) -> Column:
    return F.when(number > 0, "+").when(number < 0, "-").otherwise("")
