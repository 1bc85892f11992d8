from decimal import Decimal

from tests.compare import only, values
from tests.rows import ALICE, BOB, GOLD, NODE, OTHER_NODE, SILVER, rpc_call, day, poll
from tidemark.operators import polls, watchlist


def test_each_poll_produces_snapshot_or_rejection_reason(frames):
    cases = [
        ({}, Decimal("1.5"), None),
        ({"decimals": None}, 15, None),
        ({"decimals": 256}, 15, None),
        ({"amount": 0, "symbol": ""}, 0, None),
        ({"wallet": ALICE.upper()}, Decimal("1.5"), None),
        ({"amount": None}, None, "no_balance"),
        ({"symbol": None}, Decimal("1.5"), "no_symbol"),
        ({"amount": 2**256 - 1}, None, "too_large"),
        ({"wallet": BOB}, Decimal("1.5"), "unwatched"),
        ({"token_address": SILVER}, Decimal("1.5"), "unwatched"),
    ]
    calls = [
        row
        for n, case in enumerate(cases)
        for row in poll(queried_at=day(n), **case[0])
    ]
    responses_df = polls.best_replies(frames.calls(calls))
    snapshots_df = polls.assemble_snapshots(responses_df, frames.watchlist(ALICE))
    assert values(snapshots_df, "queried_at", "balance", "reason") == [
        (day(n), balance, reason) for n, (_, balance, reason) in enumerate(cases)
    ]


def test_selects_earliest_successful_response(frames):
    calls = [rpc_call("balanceOf", 3, attempt=3), rpc_call("balanceOf", None)]
    calls += [rpc_call("balanceOf", 1, attempt=2), rpc_call("balanceOf", 2, attempt=2)]
    assert only(polls.best_replies(frames.calls(calls)))["raw_balance"]["value"] == "1"


def test_poll_outcomes_deduplicates_calls(frames):
    first_attempts = poll(decimals=None)
    retry = rpc_call("decimals", None, attempt=2, endpoint=OTHER_NODE, error="refused")
    row = only(polls.poll_outcomes(frames.calls([*first_attempts, retry, retry])))
    assert list(row.values())[4:] == ["fallback", 4, 1, 2, "refused"]


def test_validate_config_reports_first_error_or_duplicate_per_entry(
    frames, no_broadcast
):
    validated_df = watchlist.validate_config(
        frames.wallets(ALICE, f"{ALICE}\n", ALICE[2:].upper()),
        frames.tokens(
            ("", None, None), ("é" * 100, GOLD, 0), ("A", "", -1), ("A", GOLD, None)
        ),
        frames.endpoints(None, NODE, NODE),
    )
    assert values(validated_df, "list_name", "entry_id", "problem", "repeat_of") == [
        ("endpoints", 1, "url", None),
        ("endpoints", 2, None, None),
        ("endpoints", 3, None, 2),
        ("tokens", 1, "label", None),
        ("tokens", 2, None, None),
        ("tokens", 3, "address", None),
        ("tokens", 4, "decimals", None),
        ("wallets", 1, None, None),
        ("wallets", 2, "address", None),
        ("wallets", 3, None, 1),
    ]


def test_targets_include_every_wallet_token_pair_across_bundles(frames, no_broadcast):
    tokens = [f"0x{n:040x}" for n in range(2 * watchlist.TOKENS_PER_BUNDLE + 1)]
    large_watchlist = watchlist.Watchlist(
        frames.wallets(ALICE, BOB, ALICE),
        frames.tokens(*(("A", token, 0) for token in tokens)),
    )
    expected_pairs = [(wallet, token) for wallet in (ALICE, BOB) for token in tokens]
    assert (
        values(large_watchlist.targets(), "wallet", "token_address") == expected_pairs
    )
    assert large_watchlist.target_count == len(expected_pairs)
