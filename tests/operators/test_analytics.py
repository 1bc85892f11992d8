from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import only, records, run_sql, values
from tests.rows import (
    ALICE,
    BOB,
    CAROL,
    GOLD,
    MAX_AMOUNT,
    MONDAY,
    SILVER,
    day,
    series,
    snapshot,
)
from tidemark.functions.periods import DAY, shift_timestamp
from tidemark.operators import (
    activity,
    closes,
    holdings,
    performance,
    returns,
    transfers,
)
from tidemark.plans import analytics, analytics_sql


def one_wallet_per_balance(*balances):
    return [
        snapshot(0, balance, wallet=f"w{n:04}") for n, balance in enumerate(balances)
    ]


def smallest_factor(steps):
    """Solve a series' balance equation by linear scan and bisection, using 28-digit decimals."""

    def compute_residual(factor):
        balance = steps[0]["previous"]
        for step in steps:
            balance = balance * factor ** step["gap"] + (
                step["change"] if step["is_flow"] else 0
            )
        return steps[-1]["balance"] - balance

    low, width = Decimal(1), Decimal("0.00005")
    while compute_residual(low + width) > 0:
        low += width
    for _ in range(45):
        width /= 2
        low += width if compute_residual(low + width) > 0 else 0
    return low


def test_gaps_are_forward_filled_with_previous_close(frames):
    filled = closes.forward_fill_daily_closes(
        frames.snapshots(series(0, None, None, 7))
    )
    assert values(filled, "day", "balance", "age_days") == [
        (day(0), 0, 0),
        (day(1), 0, 1),
        (day(2), 0, 2),
        (day(3), 7, 0),
    ]


def test_changes_are_split_into_interest_and_flows(frames):
    rows = series(1000, 1005, None, 1015, 1100, 400)
    row = only(performance.interest_and_flows(frames.snapshots(rows)))
    assert list(row.values())[2:] == [1000, 400, 15, 85, 700, 2]


def test_flow_totals_are_null_on_decimal_overflow(frames):
    row = only(
        performance.interest_and_flows(frames.snapshots(series(*[0, MAX_AMOUNT] * 11)))
    )
    assert (row["deposits"], row["withdrawals"]) == (
        None,
        Decimal(f"{10**38 - 10}E-18"),
    )


def test_max_drawdown_reports_earliest_on_ties(frames):
    row = only(
        performance.max_drawdown(frames.snapshots(series(9, 9, 4, 8, 4, 9, 12, 7)))
    )
    assert list(row.values())[2:] == [day(0), 9, day(2), 4, 5, day(5)]


def test_missing_position_side_defaults_to_zero(frames):
    tokens = frames.tokens(("Gold", GOLD, 0), ("GoldDEBT", SILVER, 0))
    rows = [snapshot(0, 8), snapshot(0, 2, token_address=SILVER)]
    rows.append(snapshot(0, 3, wallet=BOB, token_address=SILVER))
    result = holdings.net_positions(frames.snapshots(rows), tokens)
    assert values(result, "wallet", "net", "debt_ratio") == [
        (ALICE, 6, 0.25),
        (BOB, -3, None),
    ]


def test_majority_requires_over_half_of_holders_with_equal_max_balances(
    frames, many_partitions
):
    snapshots = frames.snapshots(one_wallet_per_balance(*[MAX_AMOUNT] * 200, 0))
    row = only(holdings.holder_concentration(snapshots))
    assert list(row.values())[1:] == [200, 0, 101, pytest.approx(0.01)]


def test_top_holder_shares_are_relative_to_total_holdings(frames):
    result = holdings.top_holders(
        frames.snapshots(one_wallet_per_balance(2, 4, 4, -5)), count=2
    )
    assert values(result, "ordinal", "wallet", "share") == [
        (1, "w0001", 0.4),
        (2, "w0002", 0.4),
    ]


def test_sketches_estimate_distinct_wallets_over_date_range(spark):
    queried_at = shift_timestamp(F.lit(MONDAY), DAY, F.col("id") % 4)
    snapshots = spark.range(200_000).select(
        F.hex("id").alias("wallet"), queried_at.alias("queried_at")
    )
    sketches = activity.daily_wallet_sketches(
        snapshots.withColumns({"token_address": F.lit(GOLD), "balance": F.lit(1)})
    )
    result = activity.active_wallets_between(sketches, day(1).date(), day(3).date())
    assert only(result)["wallets"] == pytest.approx(150_000, rel=0.03)


def test_only_unambiguous_transfers_link_wallets(frames):
    histories = {
        ALICE: (9, 8, 8, 3),
        BOB: (0, 1, 3, 8),
        CAROL: (5, 5, 3, 3),
        "other": (0, 0, 0, 5),
    }
    snapshots = frames.snapshots(
        row
        for wallet, balances in histories.items()
        for row in series(*balances, wallet=wallet)
    )
    assert values(
        transfers.matched_transfers(snapshots), "amount", "from_wallet", "to_wallet"
    ) == [
        (1, ALICE, BOB),
        (2, CAROL, BOB),
    ]
    groups = transfers.linked_wallet_groups(snapshots)
    assert values(groups, "group_wallet", "group_size") == [(ALICE, 3)] * 3 + [
        ("other", 1)
    ]


def test_money_weighted_return_solves_balance_equation(spark, sample_dir):
    steps_by_series = defaultdict(list)
    for step in run_sql(f"{analytics_sql.CLASSIFIED_STEPS} ORDER BY day", sample_dir):
        steps_by_series[step["wallet"], step["token_address"]].append(step)
    accruing_series = {
        key
        for key, steps in steps_by_series.items()
        if any(s["change"] and not s["is_flow"] for s in steps)
    }

    result = records(analytics.money_weighted_return(spark, sample_dir))

    assert {(row["wallet"], row["token_address"]) for row in result} == accruing_series
    for row in result:
        steps = steps_by_series[row["wallet"], row["token_address"]]
        assert row["days"] == sum(step["gap"] for step in steps)
        assert row["flow_steps"] == sum(step["is_flow"] for step in steps)
        assert row["apy"] == pytest.approx(
            100 * float(smallest_factor(steps) ** 365 - 1), rel=1e-9
        )


def test_money_weighted_return_handles_long_emptied_and_low_growth_series(frames):
    cases = {
        "ten years": (
            series(*(round(1.004**n, 9) for n in range(3650))),
            1.004**365 - 1,
        ),
        "emptied": (series(1000, 1005, 0, *[None] * 3000, 0), 1.005 ** (365 / 2) - 1),
        "barely growing": (series(10**18, f"{10**18}.000000000000000001"), 365e-36),
        "once negative": (series(-1, 1000, 1001), None),
        "no interest": (series(5, 5, 9), None),
    }
    rows = [
        row | {"wallet": name}
        for name, (case_rows, _) in cases.items()
        for row in case_rows
    ]
    result = dict(
        values(returns.money_weighted_return(frames.snapshots(rows)), "wallet", "apy")
    )
    expected = {name: 100 * growth for name, (_, growth) in cases.items() if growth}
    assert result == pytest.approx(expected, rel=1e-9, abs=0)
