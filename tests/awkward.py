"""Generate random input tables with a high density of edge cases.

Values are sampled from small pools, so ties, duplicates and boundary values occur naturally. All
data is synthetic, including the malformed addresses, numbers and RPC responses.
"""

from datetime import datetime
from decimal import Decimal
from random import Random

from tests.compare import Record
from tests.rows import (
    ALICE,
    BOB,
    CAROL,
    GOLD,
    NODE,
    OTHER_NODE,
    SILVER,
    MIN_POSITIVE_AMOUNT,
    TICK,
    DataFrameFactory,
    batch,
    rpc_call,
    encoded,
    snapshot,
)
from tidemark.functions.periods import DAY, HOUR, MINUTE
from tidemark.operators.requests import ROUTES
from tidemark.plans.defaults import NOW
from tidemark.sources.inputs import table_path
from tidemark.sources.schemas import SNAPSHOT_FIELDS

UPPERCASE_ALICE = "0X" + ALICE[2:].upper()
WALLETS = [ALICE, ALICE, ALICE, BOB, BOB, CAROL, UPPERCASE_ALICE, ""]
USER_INPUT_WALLETS = [*WALLETS, f" {BOB} ", ALICE[:20], f"{ALICE}\n", None]
TOKENS = [GOLD, GOLD, GOLD, SILVER, SILVER, GOLD.lower()]
SYMBOLS = ["GLD", "GLD", "GLD", "gld", ' "é\\ 🎁', ""]
BALANCES = [
    *(
        "0",
        MIN_POSITIVE_AMOUNT,
        "0.000000000000000015",
        "0.000000000000000017",
        "1.3",
        "1.43",
        "100",
    ),
    *("100", "100.5", "100.500000000000000001", "110", "89.999999999999999999", "-3.5"),
    *(
        "1234567890123456789.123456789123456789",
        "-1234567890123456789.123456789123456788",
    ),
]
DAYS_AGO = [
    0,
    0,
    0,
    1,
    1,
    1,
    2,
    2,
    3,
    4,
    5,
    7,
    8,
    9,
    10,
    14,
    16,
    23,
    30,
    30,
    31,
    45,
    73,
    74,
    90,
]
HOURS_BEFORE = [0, 0.5, 1, 2, -1, 12.5]
SIZES = [
    None,
    "",
    "1",
    "2",
    "3",
    "+4",
    "007",
    "52",
    "53",
    "366",
    "-1",
    "2.0",
    " 3",
    str(2**63 - 1),
]
REPLIES = {
    "balanceOf": [0, 1500, 1500, 5 * 10**23 + 1, 2**112, 10**37, 2**256 - 1],
    "decimals": [0, 6, 18, 24, 77, 255, 256],
    "symbol": ["GLD", "GLD", "", " é🎁" * 9, b"\xff"],
}


def write_edge_case_tables(frames: DataFrameFactory, data_dir: str, seed: int) -> None:
    """Generate every input table and write it to ``data_dir``."""
    rng = Random(seed)
    tables = {
        "balances": _with_ids(rng, "id", [_snapshot(rng) for _ in range(1500)]),
        "legacy_balances": _with_ids(rng, "id", [_legacy_row(rng) for _ in range(300)]),
        "snapshot_batches": _with_duplicates(rng, [_batch(rng, n) for n in range(120)]),
        "rpc_calls": _with_duplicates(
            rng, _with_ids(rng, "call_id", [_call(rng) for _ in range(900)])
        ),
        "watch_wallets": list(
            enumerate([BOB[2:], *USER_INPUT_WALLETS[:4], *USER_INPUT_WALLETS[6:]])
        ),
        "watch_tokens": [
            (1, "", GOLD, 9),
            (2, "Gold", GOLD, 6),
            (3, "GoldDEBT", SILVER[2:], 0),
            (4, "Gold", GOLD.lower(), 8),
            (5, "Unseen", "0x" + "f" * 40, 255),
            (6, "Broken", None, 256),
        ],
        "rpc_endpoints": list(
            enumerate([None, NODE, "wss://idle.node.invalid", NODE, "https://"])
        ),
        "poll_runs": [_run(rng, run_id) for run_id in range(12)],
        "api_requests": [_request(rng, request_id) for request_id in range(400)],
        "balance_lookups": [_lookup(rng, lookup_id) for lookup_id in range(300)],
    }
    for name, rows in tables.items():
        for part in (rows[::2], rows[1::2]):
            frames.deliver(table_path(data_dir, name), name, part)


def _random_timestamp(rng: Random) -> datetime:
    near_boundary = NOW - rng.choice(DAYS_AGO) * DAY - rng.choice(HOURS_BEFORE) * HOUR
    return near_boundary + rng.choice([0, 0, -1, 1]) * TICK


def _with_ids(rng: Random, id_column: str, rows: list[Record]) -> list[Record]:
    ids = rng.sample(range(-len(rows), 2 * len(rows)), len(rows))
    return [row | {id_column: row_id} for row, row_id in zip(rows, ids)]


def _with_duplicates(rng: Random, rows: list[Record]) -> list[Record]:
    return rows + rng.choices(rows, k=len(rows) // 4)


def _snapshot(rng: Random) -> Record:
    return snapshot(
        _random_timestamp(rng),
        Decimal(rng.choice(BALANCES)),
        wallet=rng.choice(WALLETS),
        token_address=rng.choice(TOKENS),
        symbol=rng.choice(SYMBOLS),
        decimals=rng.choice([18, 18, 18, 6]),
    )


def _legacy_row(rng: Random) -> Record:
    balances = [
        "1.5",
        "0",
        " +7. ",
        "-.25",
        "15E-1",
        "1e19",
        "5e-19",
        "1,5",
        "NaN",
        "",
        "１２",
    ]
    return _snapshot(rng) | {
        "balance": rng.choice(balances),
        "raw_balance": rng.choice(
            ["15", "0", "000150", "5", "9" * 37, "9" * 78, "0x1f", ""]
        ),
        "decimals": rng.choice([0, 1, 1, 18, 19, 60, 255, 256, -1]),
    }


def _batch(rng: Random, batch_id: int) -> Record:
    valid = [_snapshot(rng) for _ in range(rng.randrange(5))]
    invalid = _snapshot(rng) | {rng.choice(SNAPSHOT_FIELDS): None}
    duplicated = [*valid, *(row | {"balance": Decimal(7)} for row in valid)]
    items = rng.choice(
        [valid, valid, valid, duplicated, [*valid, None], [invalid, *valid], None]
    )
    return batch(batch_id, items, _random_timestamp(rng))


def _call(rng: Random) -> Record:
    method = rng.choice([*REPLIES, *REPLIES, "name"])
    valid = encoded(rng.choice(REPLIES.get(method, ["Gold"])))
    malformed = [
        "0x",
        valid[:-2],
        valid[2:],
        valid + "00" * 32,
        valid[:-1] + "g",
        valid.upper(),
        None,
    ]
    run_at = NOW - rng.choice([6, 24, 25]) * HOUR
    return rpc_call(
        method,
        None,
        run_at=run_at,
        queried_at=run_at + rng.choice([0, 0, 60]) * MINUTE,
        wallet=rng.choice(WALLETS),
        token_address=rng.choice(TOKENS),
        attempt=rng.randint(1, 3),
        called_at=run_at + rng.randrange(12) * MINUTE - rng.choice([0, 1]) * TICK,
        latency_ms=rng.choice([None, *range(0, 900, 100)]),
        endpoint=rng.choice([NODE, NODE, OTHER_NODE, None]),
        result_hex=rng.choice([valid, valid, rng.choice(malformed)]),
        error=rng.choice([None, None, None, "", "refused\nagain"]),
    )


def _run(rng: Random, run_id: int) -> tuple:
    run_at = NOW - rng.choice([1, 13]) * HOUR
    return run_id, run_at, rng.choice([None, run_at + 20 * MINUTE]), rng.random() < 0.5


def _request(rng: Random, request_id: int) -> tuple:
    route = rng.choice(
        [*ROUTES, *["balances", "yield/daily", "yield/weekly"] * 4, "Wallets"]
    )
    wallet = rng.choice(USER_INPUT_WALLETS)
    symbol = rng.choice([*SYMBOLS, None])
    return (
        request_id,
        NOW,
        route,
        wallet,
        symbol,
        *rng.choices([*SIZES, str(2**63)], k=3),
    )


def _lookup(rng: Random, lookup_id: int) -> tuple:
    kind = rng.choice(["point", "point", "history", "range", "range", "Point"])
    bounds = [
        _random_timestamp(rng),
        _random_timestamp(rng),
        NOW - 20_000 * DAY,
        NOW + 20_000 * DAY,
        None,
    ]
    from_at, to_at = rng.choices(bounds, weights=[4, 4, 1, 1, 1], k=2)
    token = rng.choice([*TOKENS, f"{GOLD} ", None])
    return lookup_id, kind, rng.choice(USER_INPUT_WALLETS), token, from_at, to_at
