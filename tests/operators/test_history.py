from unittest.mock import Mock

import pytest

from tests.compare import only, records, values
from tests.rows import ALICE, BOB, GOLD, MONDAY, SILVER, TICK, day, series, snapshot
from tidemark.functions.periods import HOUR, MINUTE
from tidemark.operators import history, intervals, lookups, moves, requests, summaries


def balances(df):
    return [row["balance"] for row in records(df)]


def test_history_filters_are_optional_and_exact(frames):
    rows = [snapshot(2, 1), snapshot(1, 2, symbol="gld"), snapshot(0, 3, wallet=BOB)]
    snapshots = frames.snapshots(rows)
    assert balances(history.balance_history(snapshots, "", "")) == [1, 2, 3]
    assert balances(history.balance_history(snapshots, limit=2)) == [1, 2]
    assert balances(history.balance_history(snapshots, ALICE.upper(), "gld")) == [2]
    assert balances(history.balance_history(snapshots, ALICE[:10])) == []


def test_history_limit_accepts_large_values_and_rejects_zero(frames, many_partitions):
    snapshots = frames.snapshots(series(*range(50)))
    full_history = history.balance_history(snapshots, limit=5_000_000_000)
    assert values(full_history, "ordinal", "balance") == [
        (n, 50 - n) for n in range(1, 51)
    ]
    with pytest.raises(ValueError, match="at least 1"):
        history.balance_history(snapshots, limit=0)


def test_large_limit_matches_top_k_and_sorts_only_required_hours(frames, monkeypatch):
    snapshots = frames.snapshots(series(*range(50)) + series(*range(50)))
    top_k = history.balance_history(snapshots, limit=5)
    monkeypatch.setattr(history, "TOP_K_LIMIT", 4)
    monkeypatch.setattr(history, "sliced", sort_spy := Mock(wraps=history.sliced))
    result = history.balance_history(snapshots, limit=5)
    assert result.dtypes == top_k.dtypes
    assert values(result, *result.columns) == values(top_k, *top_k.columns)
    assert sort_spy.call_args.args[0].count() == 6


def test_single_wallet_lookups(frames):
    other_token = snapshot(1, 9, token_address=SILVER, symbol="AG")
    snapshots = frames.snapshots(
        [*series(1, 2, 3), other_token, snapshot(5, 8, wallet=BOB)]
    )
    assert balances(history.latest_token_balance(snapshots, ALICE, GOLD.lower())) == [3]
    assert balances(history.token_history(snapshots, ALICE, GOLD, now=day(8))) == [3, 2]
    assert balances(history.wallet_snapshot(snapshots, ALICE, day(0), day(2))) == [
        9,
        1,
        2,
    ]


def test_change_as_of_cutoff_is_inclusive(frames):
    rows = [*series(1, 5), snapshot(day(0) + TICK, 1, wallet=BOB)]
    row = only(moves.change_as_of(frames.snapshots(rows), now=day(1)))
    assert (row["wallet"], row["balance_24h_ago"], row["difference"]) == (ALICE, 1, 4)


def test_alerts_only_on_changes_strictly_above_ten_percent(frames):
    cases = {
        "a": (100, 110),
        "b": (100, "110.01"),
        "c": (100, 89),
        "d": (0, 5),
        "e": (1.3, 1.43),
    }
    rows = [
        row for wallet, pair in cases.items() for row in series(*pair, wallet=wallet)
    ]
    alerts = moves.significant_moves(frames.snapshots(rows), now=day(1))
    assert values(alerts, "wallet", "change_percent") == [("b", 10.01), ("c", -11.0)]


def test_token_totals_aggregate_all_snapshots_and_distinct_wallets(frames):
    rows = [snapshot(MONDAY + n * 5 * MINUTE, 10) for n in range(-1, 12)]
    row = only(summaries.token_totals(frames.snapshots(rows), now=MONDAY + HOUR))
    assert (row["total_balance"], row["wallet_count"]) == (120, 12)
    assert (row["latest_total"], row["distinct_wallets"]) == (10, 1)


def test_intervals_span_partitions_and_skip_superseded_duplicates(
    frames, many_partitions
):
    superseded = [snapshot(100, 9) for _ in range(200)]
    rows = superseded + series(*[5] * 150, 6, *[5] * 49)
    result = intervals.balance_intervals(frames.snapshots(rows))
    assert values(
        result, "valid_from", "valid_to", "last_seen", "balance", "observations"
    ) == [
        (day(0), day(150), day(149), 5, 150),
        (day(150), day(151), day(150), 6, 1),
        (day(151), None, day(199), 5, 49),
    ]


def test_point_lookups_on_one_series_return_as_of_balances(
    frames, many_partitions, no_broadcast
):
    lookup_rows = [
        (n, "point", f" {ALICE.upper()}", GOLD, None, day(n / 4))
        for n in range(-2, 400)
    ]
    result = lookups.point_lookups(
        frames.of("balance_lookups", lookup_rows), frames.snapshots(series(*range(20)))
    )
    assert values(result, "lookup_id", "balance") == [
        (n, min(n // 4, 19)) for n in range(400)
    ]


def test_ranges_of_any_length_are_half_open(frames, no_broadcast):
    ranges = [
        (day(1), day(1) + TICK),
        (day(0) + TICK, day(2)),
        (day(-700_000), day(900_000)),
    ]
    lookup_rows = [
        (n, "range", ALICE, None, *bounds) for n, bounds in enumerate(ranges)
    ]
    result = lookups.range_lookups(
        frames.of("balance_lookups", lookup_rows), frames.snapshots(series(0, 1, 2))
    )
    assert values(result, "lookup_id", "balance") == [
        (0, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (2, 2),
    ]


def test_bind_requests_returns_first_validation_error_or_size(frames):
    cases = [
        ({"route": "Wallets"}, 404, "route", None),
        ({"route": "dashboard", "limit_text": "many"}, 200, None, None),
        ({"route": "balances", "limit_text": ""}, 200, None, 100),
        ({"route": "balances", "limit_text": "+" + "0" * 40 + "25"}, 200, None, 25),
        ({"route": "balances", "limit_text": str(2**63)}, 400, "limit", None),
        ({"route": "report/weekly", "weeks_text": "1"}, 400, "wallet", None),
        ({"route": "report/weekly", "wallet": " "}, 200, None, 2),
        ({"route": "yield/weekly", "wallet": ALICE}, 200, None, 8),
        (
            {"route": "yield/weekly", "wallet": ALICE, "weeks_text": " 4"},
            400,
            "weeks",
            None,
        ),
        (
            {"route": "yield/daily", "wallet": ALICE, "days_text": "366"},
            400,
            "days",
            None,
        ),
    ]
    rows = [params | {"request_id": n} for n, (params, *_) in enumerate(cases)]
    bound = requests.bind_requests(frames.of("api_requests", rows))
    assert values(bound, "request_id", "status", "problem", "bound_size") == [
        (n, *expected) for n, (_, *expected) in enumerate(cases)
    ]
