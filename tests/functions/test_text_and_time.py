from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.rows import ALICE, MONDAY, MIN_POSITIVE_AMOUNT, TICK, day
from tidemark.functions import addresses, display, periods

NEW_YEAR = datetime(2026, 1, 1, 12, tzinfo=UTC)
BEFORE_1970 = datetime(1969, 12, 31, 23, tzinfo=UTC)


def apply(frames, column_fn, data_type, inputs):
    return frames.evaluate(column_fn(F.col("input")), f"input {data_type}", zip(inputs))


def test_addresses_normalize_to_canonical_form(frames):
    variants = [ALICE, ALICE.upper(), ALICE[2:]]
    assert apply(frames, addresses.canonical_address, "string", variants) == [ALICE] * 3


def test_is_address_rejects_malformed_input(frames):
    texts = [
        None,
        "",
        ALICE[:-1],
        ALICE + "0",
        f" {ALICE}",
        f"{ALICE}\n",
        ALICE[:-1] + "g",
    ]
    assert set(apply(frames, addresses.is_address, "string", texts)) == {False}


def test_is_url_requires_scheme_and_rejects_whitespace(frames):
    cases = {"wss://a": True, "https://é": True, "https://": False, "a.b/c": False}
    cases |= {"https://a b": False, "https://a\n": False, "h2://a": False, None: False}
    assert apply(frames, addresses.is_url, "string", cases) == list(cases.values())


def test_days_start_at_midnight_utc(frames):
    timestamps = [MONDAY - TICK, MONDAY, BEFORE_1970]
    starts = [day(-1), MONDAY, BEFORE_1970.replace(hour=0)]
    assert apply(frames, periods.day_bucket, "timestamp", timestamps) == starts
    assert apply(frames, periods.utc_date, "timestamp", timestamps) == [
        s.date() for s in starts
    ]


def test_weeks_start_on_monday_across_year_boundary(frames):
    actual = apply(
        frames, periods.week_bucket, "timestamp", [MONDAY - TICK, MONDAY, NEW_YEAR]
    )
    assert actual == [day(-7), MONDAY, datetime(2025, 12, 29, tzinfo=UTC)]


def test_to_utc_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        periods.to_utc(datetime(2026, 1, 1))


def test_timestamp_format_strips_only_trailing_fractional_zeros(frames):
    timestamps = [NEW_YEAR, NEW_YEAR + 596_780 * TICK, NEW_YEAR + TICK]
    assert apply(frames, display.instant_text, "timestamp", timestamps) == [
        "2026-01-01T12:00:00Z",
        "2026-01-01T12:00:00.59678Z",
        "2026-01-01T12:00:00.000001Z",
    ]


def test_only_long_addresses_are_shortened(frames):
    actual = apply(frames, display.short_address, "string", [ALICE, "0x1234567890"])
    assert actual == ["0xa1a1...a1a1", "0x1234567890"]


def test_change_format_preserves_sign_when_rounded_to_zero(frames):
    changes = map(
        Decimal, ["0", MIN_POSITIVE_AMOUNT, f"-{MIN_POSITIVE_AMOUNT}", "-1234.5678905"]
    )
    actual = apply(frames, display.change_text, "decimal(38,18)", changes)
    assert actual == ["0.000000", "+0.000000", "-0.000000", "-1234.567891"]


def test_percent_format_avoids_scientific_notation(frames):
    numbers = [0.0, -0.001, 1e21]
    large_pct = "1000000000000000000000.00%"
    assert apply(frames, display.percent_text, "double", numbers) == [
        "0.00%",
        "-0.00%",
        f"+{large_pct}",
    ]
    assert apply(frames, display.apy_text, "double", numbers) == ["\N{EM DASH}"] * 2 + [
        large_pct
    ]
