"""Explicit schemas for the input tables. Schemas are never inferred from files."""

OBSERVATION = (
    "queried_at timestamp, wallet string, token_address string, symbol string, "
    "decimals smallint, raw_balance string"
)

BALANCES = f"id bigint, {OBSERVATION}, balance decimal(37,18)"
LEGACY_BALANCES = f"id bigint, {OBSERVATION}, balance string"
SNAPSHOT_BATCHES = (
    "batch_id bigint, received_at timestamp, "
    f"snapshots array<struct<{OBSERVATION}, balance decimal(37,18)>>"
)
POLL = "run_at timestamp, queried_at timestamp, wallet string, token_address string"
CALL_ATTEMPT = (
    f"{POLL}, method string, attempt int, called_at timestamp, latency_ms int, "
    "endpoint string, result_hex string, error string"
)
RPC_CALLS = f"call_id bigint, {CALL_ATTEMPT}"
WATCH_WALLETS = "entry_id bigint, wallet string"
WATCH_TOKENS = (
    "entry_id bigint, label string, address string, fallback_decimals smallint"
)
RPC_ENDPOINTS = "entry_id bigint, url string"
POLL_RUNS = "run_id bigint, run_at timestamp, finished_at timestamp, succeeded boolean"
API_REQUESTS = (
    "request_id bigint, requested_at timestamp, route string, wallet string, symbol string, "
    "limit_text string, weeks_text string, days_text string"
)
BALANCE_LOOKUPS = (
    "lookup_id bigint, kind string, wallet string, token_address string, "
    "from_at timestamp, to_at timestamp"
)

INPUT_TABLES = {
    "balances": BALANCES,
    "legacy_balances": LEGACY_BALANCES,
    "snapshot_batches": SNAPSHOT_BATCHES,
    "rpc_calls": RPC_CALLS,
    "watch_wallets": WATCH_WALLETS,
    "watch_tokens": WATCH_TOKENS,
    "rpc_endpoints": RPC_ENDPOINTS,
    "poll_runs": POLL_RUNS,
    "api_requests": API_REQUESTS,
    "balance_lookups": BALANCE_LOOKUPS,
}
WATCH_TABLES = ("watch_wallets", "watch_tokens")
CONFIG_TABLES = (*WATCH_TABLES, "rpc_endpoints")

# Snapshot fields before the store assigns an id.
SNAPSHOT_FIELDS = (
    "queried_at",
    "wallet",
    "token_address",
    "symbol",
    "decimals",
    "raw_balance",
    "balance",
)
BALANCE_COLUMNS = ("id", *SNAPSHOT_FIELDS)
PUBLIC_COLUMNS = tuple(name for name in BALANCE_COLUMNS if name != "raw_balance")
BUCKETED_COLUMNS = (*BALANCE_COLUMNS, "day_bucket", "week_bucket")
