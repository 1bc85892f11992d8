"""Conversions between token amounts and strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# One digit below Spark's maximum decimal precision, so the difference of two amounts is exact.
AMOUNT = DecimalType(37, 18)
WIDE_AMOUNT = DecimalType(38, 18)
WHOLE_DIGITS = AMOUNT.precision - AMOUNT.scale
MAX_DECIMALS = 255

# Capture groups: sign, integer digits, fractional digits, exponent.
NUMBER_PATTERN = r"\A([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]+))?\z"
ORDINARY_NUMBER_PATTERN = r"\A[0-9]{1,19}(\.[0-9]{1,18})?\z"


def zero(data_type: DecimalType = AMOUNT) -> Column:
    """Return a zero literal, typed so that combining it with other amounts preserves the scale."""
    return F.lit(0).cast(data_type)


def is_scalable(raw: Column, decimals: Column) -> Column:
    """Check whether ``raw`` is an unsigned integer of base units and ``decimals`` fits a uint8."""
    return raw.rlike(r"\A[0-9]+\z") & decimals.between(0, MAX_DECIMALS)


def scale_amount(raw: Column, decimals: Column) -> Column:
    """Return ``raw / 10^decimals``, rounded half up to 18 decimal places.

    Returns null if the inputs fail ``is_scalable`` or the amount is at least 10^19.
    """
    scientific = F.concat(raw, F.lit("E-"), decimals.cast("string"))
    return F.when(is_scalable(raw, decimals), scientific.try_cast(AMOUNT))


def scaled_text(raw: Column, decimals: Column) -> Column:
    """Format ``raw / 10^decimals`` at full precision; null if the inputs fail ``is_scalable``."""
    padded = F.concat(F.repeat(F.lit("0"), decimals + 1), raw)
    integer_part = F.left(padded, F.length(padded) - decimals)
    decimal_str = F.concat(integer_part, F.lit("."), F.right(padded, decimals))
    trimmed = _strip_trailing_zeros(F.regexp_replace(decimal_str, r"\A0+(?=[0-9])", ""))
    return F.when(is_scalable(raw, decimals), trimmed)


def parse_amount(text: Column) -> Column:
    """Parse decimal or scientific notation, rounding half away from zero to 18 decimal places.

    Ignores surrounding spaces. Returns null for non-numeric text or a magnitude of at least 10^19.
    """
    trimmed = F.trim(text)
    fast_path = F.when(trimmed.rlike(ORDINARY_NUMBER_PATTERN), trimmed.try_cast(AMOUNT))
    return fast_path.when(is_number(text), _parse_any_number(trimmed))


def is_number(text: Column) -> Column:
    """Check whether the trimmed ``text`` is a number in decimal or scientific notation."""
    return F.trim(text).rlike(NUMBER_PATTERN)


def fixed_text(amount: Column) -> Column:
    """Format a decimal in fixed-point notation at the full scale of its type."""
    # A regular cast produces 1E-18 when ANSI mode is off.
    return amount.try_cast("string")


def plain_text(amount: Column) -> Column:
    """Format a decimal with no exponent, trailing fractional zeros or trailing decimal point."""
    text = fixed_text(amount)
    return F.when(text.contains("."), _strip_trailing_zeros(text)).otherwise(text)


def _strip_trailing_zeros(decimal_str: Column) -> Column:
    return F.rtrim(F.rtrim(decimal_str, F.lit("0")), F.lit("."))


def _parse_any_number(text: Column) -> Column:
    groups = F.array(
        *(F.regexp_extract(text, NUMBER_PATTERN, group) for group in (1, 2, 3, 4))
    )
    # Binding the groups to a lambda argument evaluates them once instead of at every reference.
    return F.transform(F.array(groups), _amount_from_groups)[0]


def _amount_from_groups(groups: Column) -> Column:
    """Settle the magnitude before casting: a cast rejects 0e50 and stalls on 1e-999999999."""
    sign, integer_part, fraction, exponent = (groups[i] for i in range(4))
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    shift = F.coalesce(exponent.try_cast("double"), F.lit(0.0))
    magnitude = F.length(digits) - F.length(fraction) + shift
    normalised = F.concat(
        sign, F.lit("0."), digits, F.lit("E"), magnitude.try_cast("int")
    )
    rounds_to_zero = (digits == "") | (magnitude < -AMOUNT.scale)
    return F.when(rounds_to_zero, zero()).when(
        magnitude <= WHOLE_DIGITS, normalised.try_cast(AMOUNT)
    )
