"""Test queries on small inputs against hand-calculated results."""

from decimal import Decimal

import pytest

from tests.compare import only, records, values
from tests.rows import (
    ALICE,
    BOB,
    CAROL,
    GOLD,
    NODE,
    OTHER_NODE,
    SILVER,
    TICK,
    batch,
    rpc_call,
    day,
    series,
    snapshot,
)
from tidemark.functions.periods import DAY, HOUR
from tidemark.operators.closes import daily_balances
from tidemark.plans.catalogue import QUERIES
from tidemark.schedule import Schedule
from tidemark.sources.inputs import table_path
from tidemark.sources.schemas import INPUT_TABLES


@pytest.fixture
def run(spark, frames, tmp_path_factory):
    """Return a query runner whose keyword arguments are input table rows or query options."""

    def run_query(name, **kwargs):
        data_dir = str(tmp_path_factory.mktemp("example"))
        for table in INPUT_TABLES:
            frames.deliver(table_path(data_dir, table), table, kwargs.pop(table, []))
        return QUERIES[name](spark, data_dir, **kwargs)

    return run_query


def requests(*payloads):
    return [{"request_id": n} | payload for n, payload in enumerate(payloads, start=1)]


def test_slot_coverage_does_not_count_sparse_unscheduled_polls_as_run(run):
    wallet_counts = {0: 20, 1: 1, 2: 10, 3: 1, 4: 5, 5: 0}
    rows = [
        snapshot(slot, wallet=str(n))
        for slot, count in wallet_counts.items()
        for n in range(count)
    ]
    runs = [(slot, day(slot), None, slot != 4) for slot in (0, 3, 4)]
    options = {"schedule": Schedule(DAY), "start": day(0), "now": day(5.5)}
    slots_df = run("slot_coverage", balances=rows, poll_runs=runs, **options)
    assert [
        row[1:] for row in values(slots_df, "slot_at", "covered_share", "verdict")
    ] == [
        (1.0, "ok"),
        (0.05, "skipped"),
        (0.5, "unnoted"),
        (0.05, "empty"),
        (0.25, "failed"),
        (0.0, "skipped"),
    ]


def test_last_run_is_not_ok_without_runs_or_snapshots(run):
    assert only(run("last_run")) == {"last_run_at": None, "last_run_ok": False}


def test_timestamp_ties_resolve_to_latest_batch_and_position(run, many_partitions):
    batches = [
        batch(
            batch_id,
            [snapshot(n % 9, 100 * batch_id + n, wallet=str(n % 9)) for n in range(27)],
        )
        for batch_id in (2, 5, 3, 1)
    ]
    closes_df = daily_balances(run("append_batches", snapshot_batches=batches))
    assert values(closes_df, "balance") == list(range(518, 527))


def test_lag_is_measured_against_all_previously_stored_rows(run, many_partitions):
    times_by_id = {1: 0, 5: 2, 10**12: 0.5, 10**12 + 1: day(2) - HOUR, 2**62: 1.5}
    lags_df = run(
        "late_arrivals", balances=[snapshot(ts, id=n) for n, ts in times_by_id.items()]
    )
    assert [row[1:] for row in values(lags_df, *lags_df.columns)] == [
        (2, 1, 1, 36.0),
        (2, 1, 0, 12.0),
        (1, 0, 0, 0.0),
    ]


def test_history_filters_and_limits_apply_per_request(run):
    rows = [
        *series(1, 2, 3, every=7),
        snapshot(20, 4, wallet=BOB),
        snapshot(1, 5, symbol="AG"),
    ]
    request_params = [
        {"limit_text": "2"},
        {"wallet": ALICE.upper(), "limit_text": "3"},
        {"symbol": "AG"},
        {"wallet": BOB, "symbol": "AG"},
        {"limit_text": "0"},
    ]
    api_requests = requests(
        *({"route": "balances"} | params for params in request_params)
    )
    responses_df = run(
        "answer_history_requests", balances=rows, api_requests=api_requests
    )
    assert values(responses_df, "request_id", "ordinal", "balance") == [
        *[(1, 1, 4), (1, 2, 3)],
        *[(2, 1, 3), (2, 2, 2), (2, 3, 5)],
        (3, 1, 5),
    ]


def test_yield_and_report_period_counts_apply_per_request(run):
    def get_responses(name, prefix, *columns):
        cases = [
            ("daily", {"days_text": "2"}),
            ("daily", {}),
            ("weekly", {"weeks_text": "2"}),
        ]
        api_requests = requests(
            *(
                {"route": f"{prefix}/{grain}", "wallet": ALICE} | params
                for grain, params in cases
            )
        )
        rows = [snapshot(0, 10), snapshot(7, 20), snapshot(8, 40), snapshot(15, 50)]
        return values(
            run(name, balances=rows, api_requests=api_requests), "request_id", *columns
        )

    assert get_responses(
        "answer_yield_requests", "yield", "from_date", "to_date", "change_percent"
    ) == [
        (1, day(8), day(15), 25.0),
        (2, day(0), day(15), 400.0),
        (3, day(7), day(21), 25.0),
    ]
    assert get_responses("answer_daily_report_requests", "report", "day", "change") == [
        (1, day(15), 10),
        *[(2, day(7), 10), (2, day(8), 20), (2, day(15), 10)],
    ]
    weekly = get_responses(
        "answer_weekly_report_requests", "report", "week_start", "change"
    )
    assert weekly == [(3, day(7), 10)]


def test_balance_requests_return_closes_at_route_granularity(run):
    routes = ("latest", "daily", "weekly")
    api_requests = requests(
        *({"route": f"balances/{route}", "wallet": ALICE.upper()} for route in routes)
    )
    rows = [*series(1, 3), snapshot(0.5, 2), snapshot(8, 4), snapshot(9, wallet=BOB)]
    responses_df = run(
        "answer_balance_requests", balances=rows, api_requests=api_requests
    )
    assert values(responses_df, "request_id", "bucket", "balance") == [
        (1, None, 4),
        *[(2, day(0), 2), (2, day(1), 3), (2, day(8), 4)],
        *[(3, day(0), 3), (3, day(7), 4)],
    ]


def test_response_ordinals_follow_output_order(run, many_partitions):
    routes = ("balances/daily", "report/daily", "report/weekly", "report/weekly")
    api_requests = requests(*({"route": route, "wallet": ALICE} for route in routes))
    rows = [*series(1, 2, 4, symbol="a"), *series(None, 5, 8, symbol="Z")]

    def get_responses(name, *columns):
        responses_df = run(name, balances=rows, api_requests=api_requests)
        return values(
            responses_df, "request_id", "ordinal", "symbol", "bucket", *columns
        )

    assert get_responses("answer_balance_requests") == [
        *[(1, 1, "Z", day(2)), (1, 2, "a", day(2))],
        *[(1, 3, "Z", day(1)), (1, 4, "a", day(1))],
        (1, 5, "a", day(0)),
    ]
    assert get_responses("answer_report_requests", "change", "week_end") == [
        (2, 1, "Z", day(2), 3, None),
        *[(2, 2, "a", day(2), 2, None), (2, 3, "a", day(1), 1, None)],
        *[(3, 1, "Z", day(0), 0, day(7)), (3, 2, "a", day(0), 0, day(7))],
        *[(4, 1, "Z", day(0), 0, day(7)), (4, 2, "a", day(0), 0, day(7))],
    ]


def test_single_wallet_results_are_sorted(run, many_partitions):
    def collect_sort_keys(name):
        rows = [row for symbol in "CAB" for row in series(1, 2, 3, symbol=symbol)]
        actual = records(run(name, balances=rows, wallet=ALICE))
        return [(row["symbol"], row["day"]) for row in actual]

    assert collect_sort_keys("daily_report") == [
        (symbol, day(n)) for symbol in "ABC" for n in (2, 1)
    ]
    assert collect_sort_keys("daily_balances") == [
        (symbol, day(n)) for n in (2, 1, 0) for symbol in "ABC"
    ]


def test_token_history_starts_exactly_one_week_ago(run):
    rows = [snapshot(day(1) - TICK, 1), snapshot(1, 2), snapshot(1, 3), snapshot(9, 4)]
    lookups = [
        (1, "history", f" {ALICE.upper()} ", GOLD.lower()),
        (2, "history", ALICE[:9], GOLD),
    ]
    history_df = run(
        "token_history", balances=rows, balance_lookups=lookups, now=day(8)
    )
    assert values(history_df, "lookup_id", "ordinal", "balance") == [
        (1, 1, 4),
        (1, 2, 3),
        (1, 3, 2),
    ]


def test_backtest_window_is_inclusive_and_ten_percent_threshold_is_exclusive(run):
    checked_at = day(2) + 12.5 * HOUR
    balance_changes = {ALICE: (26, 2, 89), BOB: (23, 0, 110), CAROL: (27, 1, 200)}
    rows = [
        snapshot(checked_at - age_hours * HOUR, balance, wallet=wallet)
        for wallet, (
            previous_age,
            current_age,
            current_balance,
        ) in balance_changes.items()
        for age_hours, balance in ((previous_age, 100), (current_age, current_balance))
    ]
    alerts = values(
        run("moves_backtest", balances=rows), "checked_at", "wallet", "change_percent"
    )
    assert alerts == [(checked_at, ALICE, pytest.approx(-11))]


def test_rolling_apy_uses_actual_elapsed_days(run):
    rates_df = run(
        "rolling_apy", balances=[snapshot(0, 100), snapshot(365, 110), snapshot(371, 0)]
    )
    assert values(rates_df, "elapsed_days", "base_balance", "apy") == [
        (365, 100, pytest.approx(10)),
        (371, 100, 0),
    ]


def test_token_rate_is_lower_median_over_consecutive_positive_closes(run):
    wallet_closes = [(100, 50), (1000, 1001), (100, 101), (1, 9), (5, None, 5), (0, 7)]
    rows = [
        row
        for n, closes in enumerate(wallet_closes)
        for row in series(*closes, wallet=str(n))
    ]
    assert values(run("token_daily_rates", balances=rows), "day", "wallets", "apy") == [
        (day(1), 4, pytest.approx(44.0251, abs=1e-4))
    ]


def test_daily_totals_forward_fill_gaps_but_not_past_last_close(run):
    rows = [*series(1, None, 3), snapshot(0.5, "1.5"), *series(0, 10, wallet=BOB)]
    totals_df = run("token_daily_totals", balances=rows)
    assert values(totals_df, "day", "wallets", "holders", "total_balance") == [
        (day(0), 2, 1, Decimal("1.5")),
        (day(1), 2, 2, Decimal("11.5")),
        (day(2), 1, 1, 3),
    ]


def test_endpoint_health_reflects_latest_call(run):
    failed = rpc_call("symbol", None)
    unlisted = "https://unlisted.node.invalid"
    calls = [
        failed,
        failed,
        rpc_call("symbol", "GLD"),
        rpc_call("symbol", None, endpoint=unlisted),
    ]
    health_df = run(
        "endpoint_health", rpc_calls=calls, rpc_endpoints=[(1, NODE), (2, OTHER_NODE)]
    )
    assert values(
        health_df, "endpoint", "configured", "healthy", "error_rate", "last_error"
    ) == [
        (NODE, True, True, 0.5, "timeout"),
        (OTHER_NODE, True, True, None, None),
        (unlisted, False, False, 1.0, "timeout"),
    ]


def test_reconciles_watchlist_with_store(run):
    coverage_df = run(
        "watchlist_coverage",
        balances=[*series(1, 1), snapshot(0, wallet=CAROL)],
        watch_wallets=[(1, ALICE[2:].upper()), (2, BOB), (3, BOB)],
        watch_tokens=[(1, "Gold", GOLD, 18)],
    )
    assert values(coverage_df, "wallet", "coverage", "records", "last_query") == [
        (ALICE, "covered", 2, day(1)),
        (BOB, "never_stored", 0, None),
        (CAROL, "unwatched", 1, day(0)),
    ]


def test_wallet_case_merges_lists_case_variants(run):
    wallets = ("0xab", "0xAB", "0xAB", "0xCD")
    rows = [
        snapshot(n, wallet=wallet) | {"balance": "?"}
        for n, wallet in enumerate(wallets)
    ]
    merges_df = run("wallet_case_merges", legacy_balances=rows)
    assert values(
        merges_df, "wallet", "spellings", "merged", "records", "rows_changed"
    ) == [
        ("0xab", ["0xAB", "0xab"], True, 3, 2),
        ("0xcd", ["0xCD"], False, 1, 1),
    ]


def test_duplicate_observations_count_as_activity_and_are_reported(run):
    rows = [
        snapshot(2, 5),
        snapshot(2, 5),
        snapshot(1, 9),
        snapshot(1, 4),
        snapshot(day(1) + TICK),
    ]
    activity_df = run("wallet_activity", balances=rows)
    assert values(activity_df, "total_records", "first_query", "last_query") == [
        (5, day(1), day(2))
    ]
    duplicates_df = run("duplicate_observations", balances=rows)
    assert values(
        duplicates_df, "kept_id", "kept_balance", "max_balance", "conflicting"
    ) == [
        (rows[1]["id"], 5, 5, False),
        (rows[3]["id"], 4, 9, True),
    ]


def test_token_metadata_history_lists_renamed_and_shared_symbols(run):
    rows = [snapshot(1), snapshot(0, wallet=BOB), snapshot(1, symbol="gld")]
    metadata_df = run(
        "token_metadata_history", balances=[*rows, snapshot(0, token_address=SILVER)]
    )
    columns = ("token_address", "symbol", "wallets", "is_current", "symbol_contracts")
    assert values(metadata_df, *columns) == [
        (GOLD, "GLD", 2, False, 2),
        (GOLD, "gld", 1, True, 1),
        (SILVER, "GLD", 1, True, 2),
    ]
