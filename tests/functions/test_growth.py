from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.rows import MAX_AMOUNT, MIN_POSITIVE_AMOUNT
from tidemark.functions import growth


def evaluate_metric(frames, metric_fn, cases):
    """Evaluate a metric for each (previous, current) pair in ``cases``."""
    rows = [
        (Decimal(str(previous)), Decimal(str(current))) for previous, current in cases
    ]
    schema = "previous decimal(37,18), current decimal(37,18)"
    return frames.evaluate(metric_fn(F.col("current"), F.col("previous")), schema, rows)


def test_daily_apy_compounds_and_is_zero_where_undefined(frames):
    cases = {
        (100, 101): 3678.343433,
        (100, 100): 0,
        (100, 40): -100,
        (-100, -101): 3678.343433,
        (0, 100): 0,
        (100, 0): 0,
        (100, -1): 0,
        (1, 8): 0,
        (1, "6.95"): 0,
        ("0.02", MIN_POSITIVE_AMOUNT): 0,
        ("0.019999999999999999", MIN_POSITIVE_AMOUNT): -100,
    }
    actual = evaluate_metric(
        frames, lambda current, previous: growth.apy(current, previous, 1), cases
    )
    assert actual == pytest.approx(list(cases.values()))


def test_apy_preserves_precision_for_smallest_change(frames):
    cases = [(1, "1.000000000000000001")]
    (actual,) = evaluate_metric(
        frames, lambda current, previous: growth.apy(current, previous, 1), cases
    )
    assert actual == pytest.approx(365e-16, rel=1e-9, abs=0)


def test_ten_percent_change_threshold_is_exclusive(frames):
    cases = {
        ("0.70", "0.77"): False,
        ("1.30", "1.43"): False,
        ("1.30", "1.430000000000000001"): True,
        (100, 90): False,
        (100, 89): True,
        ("0.000000000000000015", "0.000000000000000017"): True,
        (MAX_AMOUNT, f"-{MAX_AMOUNT}"): True,
    }
    assert evaluate_metric(frames, growth.moved_beyond, cases) == list(cases.values())


def test_percentages_round_half_away_from_zero_exactly(frames):
    cases = {
        (100, "112.345"): 12.35,
        (100, "112.344999999999999999"): 12.34,
        (100, "87.655"): -12.35,
        (3, "3.30015"): 10.01,
        (-100, -150): 50.0,
        (0, 5): 0.0,
        (MIN_POSITIVE_AMOUNT, MAX_AMOUNT): 1e39,
    }
    actual = evaluate_metric(frames, growth.rounded_change_percent, cases)
    assert actual == pytest.approx(list(cases.values()), rel=1e-15)


def test_interest_is_at_most_half_a_percent_per_day(frames):
    cases = {(100, 100): True, (100, 101): True, (100, "101.000000000000000001"): False}
    cases |= {
        (100, "99.999999999999999999"): False,
        (0, MIN_POSITIVE_AMOUNT): False,
        (-100, -99): False,
    }

    def is_two_day_interest(current, previous):
        return growth.is_interest(current - previous, previous, F.lit(2))

    assert evaluate_metric(frames, is_two_day_interest, cases) == list(cases.values())
