"""DuckDB reference queries for ingestion. Store-assigned IDs are omitted."""

from tidemark.plans.common_sql import (
    BUCKETS,
    DAY,
    DECODED_CALLS,
    INCOMING_SNAPSHOTS,
    IS_URL,
    SCALED_AMOUNT,
    TOKEN_ENTRIES,
    WALLET_ENTRIES,
    canonical,
    closes,
    newest,
    latest_merged_snapshots,
)

_MERGE_ACTION = """
    CASE WHEN old.id IS NULL THEN 'inserted' WHEN incoming THEN 'updated' ELSE 'kept' END AS action
"""


def _first_non_null_reply(column: str) -> str:
    return f"first({column} ORDER BY attempt, call_id) FILTER ({column} IS NOT NULL)"


VALIDATE_CONFIG = f"""
WITH entries AS (
    SELECT 'wallets' AS list_name, entry_id, {canonical("wallet")} AS form,
        CASE WHEN form IS NULL THEN 'address' END AS problem
    FROM watch_wallets
    UNION ALL
    SELECT 'tokens', entry_id, {canonical("address")} AS form, CASE
        WHEN (length(label) BETWEEN 1 AND 100) IS NOT TRUE THEN 'label'
        WHEN form IS NULL THEN 'address'
        WHEN (fallback_decimals BETWEEN 0 AND 255) IS NOT TRUE THEN 'decimals'
    END
    FROM watch_tokens
    UNION ALL
    SELECT 'endpoints', entry_id, url, CASE WHEN {IS_URL} IS NOT TRUE THEN 'url' END
    FROM rpc_endpoints
)
SELECT list_name, entry_id, problem, CASE WHEN problem IS NULL THEN form END AS canonical,
    CASE WHEN problem IS NULL
        THEN nullif(min(entry_id) OVER (PARTITION BY list_name, canonical), entry_id)
    END AS repeat_of
FROM entries
"""

POLL_TARGETS = f"""
SELECT wallet_entry_id, token_entry_id, wallet, token_address, label, fallback_decimals
FROM {WALLET_ENTRIES}, {TOKEN_ENTRIES}
"""

DECODE_REPLIES = f"""
SELECT call_id, method, status, raw_balance, decimals, symbol FROM {DECODED_CALLS}
"""

ASSEMBLE_SNAPSHOTS = f"""
WITH polls AS (
    SELECT run_at, queried_at, wallet AS recorded_wallet, token_address,
        {_first_non_null_reply("raw_balance")} AS raw_balance, {_first_non_null_reply("decimals")} AS given_decimals,
        {_first_non_null_reply("symbol")} AS symbol
    FROM {DECODED_CALLS} GROUP BY 1, 2, 3, 4
), fallbacks AS (
    SELECT token_address AS token, arg_min(fallback_decimals, token_entry_id) AS fallback
    FROM {TOKEN_ENTRIES} GROUP BY 1
), completed AS (
    SELECT *, coalesce(given_decimals, fallback) AS decimals,
        {canonical("recorded_wallet")} AS wallet
    FROM polls LEFT JOIN fallbacks ON token = {canonical("token_address")}
)
SELECT run_at, queried_at, wallet, token_address, symbol, decimals, raw_balance,
    {SCALED_AMOUNT} AS balance,
    CASE
        WHEN token IS NULL OR (wallet IN (SELECT wallet FROM {WALLET_ENTRIES})) IS NOT TRUE
            THEN 'unwatched'
        WHEN raw_balance IS NULL THEN 'no_balance'
        WHEN symbol IS NULL THEN 'no_symbol'
        WHEN balance IS NULL THEN 'too_large'
    END AS reason,
    recorded_wallet
FROM completed
"""

INGESTED_SNAPSHOTS = f"""
SELECT queried_at, wallet, token_address, symbol, decimals, raw_balance, balance, {BUCKETS}
FROM ({ASSEMBLE_SNAPSHOTS}) WHERE reason IS NULL
"""

APPENDED_SNAPSHOTS = (
    f"SELECT * EXCLUDE (received_at), {BUCKETS} FROM {INCOMING_SNAPSHOTS}"
)

UPSERT_LATEST_BALANCES = f"""
SELECT wallet, symbol, won.token_address, won.balance, won.queried_at, {_MERGE_ACTION}
FROM {latest_merged_snapshots()} won LEFT JOIN {newest("wallet, symbol")} old USING (wallet, symbol)
"""

MERGE_DAILY_CLOSES = f"""
SELECT wallet, symbol, bucket AS day, won.token_address, won.balance, won.queried_at,
    old.balance AS old_balance, {_MERGE_ACTION}
FROM {latest_merged_snapshots(DAY)} won LEFT JOIN {closes(DAY)} old USING (wallet, symbol, bucket)
"""
