"""DuckDB reference queries for retention, repair, export and migration."""

from tidemark.plans.common_sql import (
    BUCKETS,
    DAY,
    NEWEST_FIRST,
    NOW,
    SCALED_AMOUNT,
    SCALED_TEXT,
)

_IS_RECENT = f"queried_at >= {NOW} - INTERVAL 720 HOUR"

PURGE_EXPIRED = f"SELECT * FROM balances WHERE {_IS_RECENT}"

DOWNSAMPLE_HISTORY = f"""
SELECT * FROM balances
QUALIFY {_IS_RECENT}
    OR row_number() OVER (PARTITION BY wallet, token_address, symbol, {DAY} {NEWEST_FIRST}) = 1
"""

REPAIR_DECIMALS = f"""
WITH majorities AS (
    SELECT token_address, decimals FROM balances GROUP BY token_address, decimals
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY token_address)
        AND decimals BETWEEN 0 AND 255
), wrong AS (
    SELECT id, decimals AS truth, {SCALED_AMOUNT} AS amount
    FROM (SELECT * RENAME (decimals AS stored) FROM balances) JOIN majorities USING (token_address)
    WHERE stored <> decimals
)
SELECT balances.* REPLACE (
        if(amount IS NULL, decimals, truth) AS decimals, coalesce(amount, balance) AS balance
    ),
    CASE WHEN truth IS NULL THEN 'kept' WHEN amount IS NULL THEN 'unrepairable' ELSE 'repaired' END
        AS action,
    if(amount IS NULL, NULL, balances.decimals) AS old_decimals,
    if(amount IS NULL, NULL, balances.balance) AS old_balance
FROM balances LEFT JOIN wrong USING (id)
"""

EXPORTED_VALUES = r"""
SELECT id,
    regexp_replace(strftime(queried_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f'), '\.?0*$', '')
        || 'Z' AS queried_at,
    wallet, token_address, symbol, decimals,
    regexp_replace(balance::VARCHAR, '\.?0*$', '') AS balance
FROM balances
"""

MIGRATE_LEGACY = rf"""
SELECT * FROM (
    SELECT * REPLACE (lower(wallet) AS wallet, TRY_CAST(balance AS DECIMAL(37, 18)) AS balance),
        {BUCKETS}
    FROM legacy_balances
    WHERE regexp_full_match(balance, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
)
WHERE balance IS NOT NULL
"""

ROLLBACK_MIGRATION = "SELECT * REPLACE (balance::VARCHAR AS balance) FROM balances"

MERGE_LEGACY_HISTORY = f"""
SELECT 'current' AS source, id AS source_id, queried_at, lower(wallet) AS wallet, token_address,
    symbol, decimals, balance
FROM balances
UNION ALL
SELECT 'legacy', id, queried_at, lower(wallet), token_address, symbol, decimals, amount
FROM (SELECT *, {SCALED_AMOUNT} AS amount FROM legacy_balances) old
ANTI JOIN balances kept ON lower(old.wallet) = lower(kept.wallet)
    AND lower(old.token_address) = lower(kept.token_address) AND old.queried_at = kept.queried_at
WHERE amount IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY lower(wallet), lower(token_address), queried_at)
"""

WALLET_CASE_MERGES = """
SELECT lower(spelling) AS wallet, list_sort(list(DISTINCT spelling)) AS spellings,
    count(DISTINCT spelling) > 1 AS merged, count(*) AS records,
    count(*) FILTER (spelling <> lower(spelling)) AS rows_changed,
    min(queried_at) AS first_query, max(queried_at) AS last_query
FROM (SELECT wallet AS spelling, queried_at FROM legacy_balances) GROUP BY 1
"""

AUDIT_LEGACY_AMOUNTS = f"""
SELECT id, {SCALED_TEXT} AS exact_text, {SCALED_AMOUNT} AS amount,
    CASE WHEN exact_text IS NULL THEN 'unreadable' WHEN exact_text = balance THEN 'same'
        ELSE 'differs' END AS verdict
FROM legacy_balances
"""

PROBED_PAIRS = f"""
WITH lowered AS (
    SELECT * REPLACE (lower(wallet) AS wallet, lower(token_address) AS token_address) FROM balances
), pairs AS (
    SELECT wallet, token_address, count(*) OVER () AS last_place,
        row_number() OVER (ORDER BY count(*) DESC, wallet, token_address) AS place
    FROM lowered GROUP BY wallet, token_address
), asked AS (
    SELECT 'busiest' AS read_name, wallet, token_address FROM pairs WHERE place = 1
    UNION ALL SELECT 'middle', wallet, token_address FROM pairs WHERE place = ceil(last_place / 2)
    UNION ALL SELECT 'rarest', wallet, token_address FROM pairs WHERE place = last_place
    UNION ALL SELECT 'stranger', '0x' || repeat('8', 40), token_address FROM pairs WHERE place = 1
)
SELECT read_name, wallet, token_address, count(id) AS records, min(queried_at) AS first_query,
    max(queried_at) AS last_query, first(balance {NEWEST_FIRST}) AS balance,
    (SELECT count(*) FROM balances) AS store_records
FROM asked LEFT JOIN lowered USING (wallet, token_address)
GROUP BY read_name, wallet, token_address
"""
