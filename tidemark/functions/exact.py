"""Exact sums and comparisons of amounts.

An amount already uses 37 of Spark's 38 digits of decimal precision, so products are rounded and
intermediate sums can overflow. Where exact results are required, an amount is split into integer
and fractional parts, both of which have spare precision.
"""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.amounts import AMOUNT, WIDE_AMOUNT

UNITS_PER_TOKEN = Decimal(10**AMOUNT.scale)


class Parts(NamedTuple):
    """A number represented as ``whole + fraction``. After summing, ``fraction`` may exceed 1."""

    whole: Column
    fraction: Column

    @classmethod
    def of(cls, amount: Column) -> "Parts":
        """Split an amount into parts that can be summed over 10^18 rows without overflow."""
        whole, fraction = _split(amount)
        return cls(whole.cast("decimal(28,0)"), fraction.cast("decimal(28,18)"))

    def summed(self) -> "Parts":
        """Return the aggregate sum of each part."""
        return Parts(F.sum(self.whole), F.sum(self.fraction))

    def minus(self, other: "Parts") -> "Parts":
        """Subtract ``other`` without loss of precision."""
        fraction = self.fraction.cast(AMOUNT) - other.fraction.cast(AMOUNT)
        return Parts(self.whole - other.whole, fraction)

    def is_positive(self) -> Column:
        """Check whether the value is strictly greater than 0."""
        narrowed_whole = self.whole.try_cast("decimal(20,0)")
        return F.coalesce(self.fraction > -narrowed_whole, self.whole > 0)

    def to_double(self) -> Column:
        """Convert to a double, regardless of magnitude."""
        return self.whole.cast("double") + self.fraction.cast("double")

    def to_amount(self) -> Column:
        """Convert to a decimal, or null if the value has more than 20 integer digits."""
        carry, fraction = _split(self.fraction)
        whole = self.whole + carry
        sign_adjustment = (whole < 0).cast("int").cast("decimal(1,0)")
        units = F.try_add(
            F.try_multiply(whole + sign_adjustment, F.lit(UNITS_PER_TOKEN)),
            ((fraction - sign_adjustment) * F.lit(UNITS_PER_TOKEN)).cast("bigint"),
        )
        return F.concat(units.cast("string"), F.lit(f"E-{AMOUNT.scale}")).try_cast(
            WIDE_AMOUNT
        )


def exact_sum(amount: Column) -> Column:
    """Sum signed amounts exactly; null only if the final total has more than 20 integer digits."""
    return Parts.of(amount).summed().to_amount()


def weighted_abs_exceeds(
    left: Column, left_weight: Column | int, right: Column, right_weight: Column | int
) -> Column:
    """Check ``|left| * left_weight > |right| * right_weight``, for integer weights below 10^17."""
    left_weight = F.lit(left_weight)
    right_weight = F.lit(right_weight)
    return F.coalesce(
        _narrow_product(left, left_weight) > _narrow_product(right, right_weight),
        _wide_product(left, left_weight)
        .minus(_wide_product(right, right_weight))
        .is_positive(),
    )


def _split(amount: Column) -> tuple[Column, Column]:
    return F.floor(amount), F.pmod(amount, F.lit(Decimal(1))).cast("decimal(18,18)")


def _narrow_product(amount: Column, weight: Column) -> Column:
    """Return the exact product if guaranteed to fit one decimal (the common case), else null."""
    return F.abs(amount.try_cast("decimal(28,18)")) * weight.try_cast("decimal(9,0)")


def _wide_product(amount: Column, weight: Column) -> Parts:
    # Spark's abs rounds a negative decimal to 34 digits, so take the absolute value of each part.
    whole = F.when(amount < 0, -F.ceil(amount)).otherwise(F.floor(amount))
    fraction = F.abs(amount % F.lit(Decimal(1))).cast("decimal(18,18)")
    factor = weight.try_cast("decimal(17,0)")
    return Parts(whole * factor, fraction * factor)
