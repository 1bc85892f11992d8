"""Balance growth metrics. Amounts are subtracted exactly and divided as doubles."""

import math
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.amounts import AMOUNT
from tidemark.functions.exact import weighted_abs_exceeds

DAYS_PER_YEAR = 365
TENTH = Fraction(1, 10)
# Ratios up to this round to 0 at 16 decimal places, so the balance is treated as zero.
NEAR_ZERO_RATIO = Fraction(5, 10**17)
# Maximum daily interest rate; any larger increase is classified as a deposit.
MAX_DAILY_INTEREST = Fraction(1, 200)


def change_percent(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous``, or 0 if ``previous`` is 0."""
    return F.coalesce(_relative_change(current, previous) * 100, F.lit(0.0))


def rounded_change_percent(current: Column, previous: Column) -> Column:
    """Round ``change_percent`` half away from zero to 2 decimal places, resolving ties exactly."""
    percent = change_percent(current, previous)
    basis_points = (F.abs(percent) * 100).try_cast("bigint")
    doubled_midpoint = basis_points.cast("decimal(19,0)") * 2 + 1
    rounds_down = weighted_abs_exceeds(
        previous, doubled_midpoint, current - previous, 20_000
    )
    rounded = (
        F.signum(percent).cast("int")
        * (basis_points + (~rounds_down).cast("int"))
        / 100
    )
    return F.when(previous != 0, F.coalesce(rounded, percent)).otherwise(percent)


def daily_avg_change(change: Column, days: Column) -> Column:
    """Return the average change per day, or 0 if ``days`` is 0."""
    return F.coalesce(F.try_divide(change.cast("double"), days), F.lit(0.0))


def apy(current: Column, previous: Column, days: Column | int) -> Column:
    """Compute the annual percentage yield from ``previous`` to ``current`` over ``days``.

    Returns 0 rather than null or infinity if ``previous`` is 0, the balance fell to effectively
    zero or changed sign, ``days`` is 0, or the result overflows a double.
    """
    change = _relative_change(current, previous)
    ratio = F.try_divide(current.cast("double"), previous.cast("double"))
    has_balance = ~_is_ratio_near_zero(current, previous)
    log_growth = F.when(change > -0.5, F.log1p(change)).when(has_balance, F.log(ratio))
    return annualise(log_growth, days)


def apy_of_daily_ratio(ratio: Column) -> Column:
    """Compute the APY of a balance that is multiplied by ``ratio`` every day."""
    return annualise(F.when(ratio > float(NEAR_ZERO_RATIO), F.log(ratio)), 1)


def annualise(log_growth: Column, days: Column | int) -> Column:
    """Convert log growth over ``days`` to a compounded annual percentage; 0 if undefined."""
    percent = F.expm1(F.try_divide(log_growth * DAYS_PER_YEAR, F.lit(days))) * 100
    return F.coalesce(F.nullif(percent, F.lit(math.inf)), F.lit(0.0))


def moved_beyond(current: Column, previous: Column, share: Fraction = TENTH) -> Column:
    """Check whether the absolute change is strictly greater than ``share`` of ``|previous|``."""
    exceeds_threshold = weighted_abs_exceeds(
        current - previous, share.denominator, previous, share.numerator
    )
    return (current != previous) & exceeds_threshold


def is_interest(change: Column, previous: Column, days: Column) -> Column:
    """Check whether ``change`` is between 0 and the max interest on ``previous`` over ``days``."""
    rate = MAX_DAILY_INTEREST
    exceeds_max = weighted_abs_exceeds(
        change, rate.denominator, previous, days * rate.numerator
    )
    return (previous >= 0) & ((change == 0) | ((change > 0) & ~exceeds_max))


def _relative_change(current: Column, previous: Column) -> Column:
    return F.try_divide((current - previous).cast("double"), previous.cast("double"))


def _is_ratio_near_zero(current: Column, previous: Column) -> Column:
    """Check whether ``current / previous <= NEAR_ZERO_RATIO``, for amounts of the same sign."""
    factor = F.lit(Decimal(int(1 / NEAR_ZERO_RATIO)))
    scaled = (current.try_cast("decimal(21,18)") * factor).try_cast(AMOUNT)
    is_near_zero = F.when(previous > 0, scaled <= previous).otherwise(
        scaled >= previous
    )
    return F.coalesce(is_near_zero, F.lit(False))
