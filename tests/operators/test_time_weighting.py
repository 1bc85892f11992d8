from datetime import UTC, datetime
from decimal import Decimal

import pytest

from tests.compare import assert_same, records, run_sql, values
from tests.rows import BOB, MAX_AMOUNT, MIN_POSITIVE_AMOUNT, snapshot
from tidemark.functions.periods import DAY, to_micros
from tidemark.operators.intervals import time_weighted_balances
from tidemark.plans import history, history_sql


def at(month, day):
    return datetime(2026, month, day, tzinfo=UTC)


def test_balance_is_carried_forward_across_months_until_next_poll(frames):
    rows = [
        snapshot(at(1, 28), 7),
        snapshot(at(1, 28), 10),
        snapshot(at(1, 31), 0),
        snapshot(at(3, 2), 31),
        snapshot(at(4, 1), 999),
        snapshot(at(1, 1), 5, wallet=BOB),
    ]
    monthly_df = time_weighted_balances(frames.snapshots(rows))
    assert values(monthly_df, *monthly_df.columns[2:]) == [
        (at(1, 1), 4 * to_micros(DAY), 7.5, 0, 10),
        (at(2, 1), 28 * to_micros(DAY), 0, 0, 0),
        (at(3, 1), 31 * to_micros(DAY), 30, 0, 31),
    ]


@pytest.mark.parametrize(
    "balance",
    [
        MIN_POSITIVE_AMOUNT,
        f"-{MIN_POSITIVE_AMOUNT}",
        "0.1",
        MAX_AMOUNT,
        f"-{MAX_AMOUNT}",
    ],
)
def test_redundant_polls_do_not_change_average(frames, balance):
    def compute_averages(days):
        snapshots_df = frames.snapshots(snapshot(at(1, day), balance) for day in days)
        return values(time_weighted_balances(snapshots_df), "average_balance")

    (baseline,) = compute_averages([1, 31])
    assert compute_averages([1, 2, 3, 11, 18, 31]) == [baseline]
    assert baseline == pytest.approx(float(Decimal(balance)), rel=1e-15, abs=0)


def test_series_split_into_hourly_buckets_matches_reference_sql(
    spark, awkward_dir, busy_series
):
    actual = records(history.time_weighted_balances(spark, awkward_dir))
    assert_same(actual, run_sql(history_sql.TIME_WEIGHTED_BALANCES, awkward_dir))
