from decimal import Decimal

import pytest

from tests.compare import only, records, values
from tests.rows import (
    ALICE,
    BOB,
    GOLD,
    SILVER,
    MIN_POSITIVE_AMOUNT,
    TICK,
    day,
    series,
    snapshot,
)
from tidemark.operators import closes, pages, reports

# Weekly closing balances (oldest first), then expected change, percent, daily average and APY.
WEEKLY_CASES = {
    "single close": ([1000], 0, 0, 0, 0),
    "growth": ([10000, 10100], 100, 1, 14.285714, 68.007541),
    "four weeks": ([2000, 2040, 2070, 2100], 100, 5, 4.761905, 133.501781),
    "fewer weeks than asked": ([490, 500], 10, 2.040816, 1.428571, 186.746075),
    "loss": ([10000, 9500], -500, -5, -71.428571, -93.106415),
    "fall to zero": ([1000, 0], -1000, -100, -142.857143, 0),
    "rise from zero": ([0, 100], 100, 0, 14.285714, 0),
    "large growth": ([10000, 11000], 1000, 10, 142.857143, 14299.017813),
}


def test_weekly_report_compares_latest_and_earliest_close(frames):
    rows = [
        row
        for name, case in WEEKLY_CASES.items()
        for row in series(*case[0], every=7, symbol=name)
    ]
    report = records(reports.weekly_report(frames.snapshots(rows), weeks=4))

    assert len(report) == len(WEEKLY_CASES)
    for row in report:
        balances, *expected = WEEKLY_CASES[row["symbol"]]
        actual = [
            float(row["change"]),
            row["change_percent"],
            row["daily_avg_change"],
            row["apy"],
        ]
        assert actual == pytest.approx(expected, abs=1e-6)
        assert (row["week_start"], row["week_end"]) == (day(0), day(7 * len(balances)))
        assert row["current_balance"] == balances[-1]
        assert row["previous_balance"] == (balances[0] if len(balances) > 1 else 0)


def test_elapsed_days_are_measured_between_week_starts(frames):
    rows = [snapshot(day(7) - TICK, 100), snapshot(day(7), 107)]
    assert only(reports.weekly_report(frames.snapshots(rows)))["daily_avg_change"] == 1


def test_contracts_with_same_symbol_merge_only_when_grouped_by_symbol(frames):
    snapshots_df = frames.snapshots(
        [snapshot(0, 1), snapshot(1, 2, token_address=SILVER)]
    )
    assert values(closes.latest_balances(snapshots_df), "token_address") == [SILVER]
    assert values(closes.latest_by_token(snapshots_df), "token_address") == [
        GOLD,
        SILVER,
    ]


def test_daily_yield_uses_latest_days_with_data_per_wallet(frames):
    rows = series(1, 2, 3, 4) + series(1, 2, symbol="ENDED")
    rows += [snapshot(-400, 5, wallet=BOB), snapshot(-300, 6, wallet=BOB)]
    yields_df = reports.daily_yield(frames.snapshots(rows), days=2)
    assert values(yields_df, "wallet", "symbol", "from_date", "to_date") == [
        (ALICE, "GLD", day(2), day(3)),
        (BOB, "GLD", day(-400), day(-300)),
    ]


def test_daily_report_treats_gap_as_one_day(frames):
    row = only(reports.daily_report(frames.snapshots(series(100, 101, every=4))))
    assert (row["day"], row["apy"]) == (day(4), pytest.approx(3678.343433))


def test_change_keeps_full_precision_for_large_balances(frames):
    large_balance = "9" * 19
    rows = series(large_balance, large_balance + MIN_POSITIVE_AMOUNT[1:])
    assert only(reports.daily_report(frames.snapshots(rows)))["change"] == Decimal(
        MIN_POSITIVE_AMOUNT
    )


def test_weekly_yield_requires_two_closes_and_ends_at_week_end(frames):
    rows = series(1, 3, every=7) + series(5, symbol="NEW")
    row = only(reports.weekly_yield(frames.snapshots(rows)))
    assert (row["symbol"], row["to_date"], row["change_percent"]) == (
        "GLD",
        day(14),
        200,
    )


@pytest.mark.parametrize(
    ("report", "sizes"),
    [
        (reports.weekly_report, (1, 53)),
        (reports.weekly_yield, (0, 53)),
        (reports.daily_report, (1, 366)),
        (reports.daily_yield, (-1, 366)),
    ],
)
def test_rejects_out_of_range_period_counts(frames, report, sizes):
    for size in sizes:
        with pytest.raises(ValueError, match="must be from 2"):
            report(frames.snapshots([]), size)


@pytest.mark.parametrize(
    "operator",
    [
        closes.latest_balances,
        closes.latest_by_token,
        closes.daily_balances,
        closes.weekly_balances,
        reports.weekly_report,
        reports.daily_report,
        reports.weekly_yield,
        reports.daily_yield,
        pages.wallet_pages,
        pages.chart_series,
        pages.page_period_yield,
    ],
)
def test_wallet_filter_is_case_insensitive(frames, operator):
    snapshots_df = frames.snapshots(
        series(1, 2, every=7) + series(3, 4, every=7, wallet=BOB)
    )
    assert set(values(operator(snapshots_df, wallet=BOB.upper()), "wallet")) == {BOB}


def test_wallet_page_keeps_stale_balances_and_empty_sections(frames):
    rows = [snapshot(-100, symbol="OLD")] + [
        snapshot(7 * n, symbol=f"S{n}") for n in range(8)
    ]
    page = only(pages.wallet_pages(frames.snapshots(rows)))
    assert [entry["symbol"] for entry in page["latest"]] == [
        row["symbol"] for row in rows
    ]
    assert [entry["symbol"] for entry in page["weekly"]] == [
        row["symbol"] for row in rows[1:]
    ]
    assert page["daily"] == []


def test_yield_cards_use_report_row_dates(frames):
    cards_df = pages.page_period_yield(frames.snapshots(series(800, 900, 1000)))
    assert values(
        cards_df, "grain", "from_date", "to_date", "change", "change_percent"
    ) == [
        ("day", day(1), day(2), 200, 25),
        ("week", day(0), day(0), 1000, 0),
    ]


def test_formats_weekly_report_as_plain_text(frames):
    report_df = reports.weekly_report(frames.snapshots(series(10000, 10100, every=7)))
    assert list(only(pages.format_weekly_report(report_df)).values())[2:] == [
        "0xa1a1...a1a1",
        "Feb 2 \N{EN DASH} Feb 16, 2026",
        "10000.000000",
        "10100.000000",
        "+100.000000",
        "+1.00%",
        "68.01%",
    ]
