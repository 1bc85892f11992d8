"""DuckDB reference queries for listings, aggregates, balance changes and data quality checks."""

from tidemark.plans.common_sql import (
    BUCKETS,
    DATE,
    DAY,
    HOLDINGS,
    NEWEST_FIRST,
    NOW,
    SCALED_AMOUNT,
    WEEK,
    apy,
    canonical,
    days,
    double,
    is_significant_move,
    newest,
    percent,
    ratio,
)


def _latest_snapshots_where(condition: str) -> str:
    return newest("wallet, token_address", f"(FROM balances WHERE {condition})")


def _latest_snapshots_before_check(from_hours: int, to_hours: int) -> str:
    candidates = f"""(
        FROM checks JOIN balances ON queried_at
        BETWEEN checked_at - INTERVAL {from_hours} HOUR AND checked_at - INTERVAL {to_hours} HOUR
    )"""
    return newest("checked_at, wallet, token_address", candidates)


SCAN_BALANCES = f"SELECT *, {BUCKETS} FROM balances"

BALANCE_HISTORY = f"""
SELECT (row_number() OVER ({NEWEST_FIRST}))::INT AS ordinal, * EXCLUDE (raw_balance)
FROM balances QUALIFY ordinal <= 100
"""

RECENT_BALANCES = f"""
SELECT id, queried_at, wallet, symbol, balance FROM balances
WHERE queried_at >= {NOW} - INTERVAL 1 HOUR {NEWEST_FIRST}
"""

LIST_WALLETS = "SELECT DISTINCT wallet FROM balances ORDER BY wallet"

WALLET_ACTIVITY = """
SELECT wallet, count(*) AS total_records, min(queried_at) AS first_query,
    max(queried_at) AS last_query
FROM balances GROUP BY wallet
"""

DAILY_VOLUME = f"""
SELECT {DATE} AS date, count(*) AS records, count(DISTINCT wallet) AS unique_wallets
FROM balances WHERE queried_at >= {NOW} - INTERVAL 720 HOUR GROUP BY 1 ORDER BY 1 DESC
"""

TOKEN_TOTALS = f"""
SELECT token_address, first(symbol {NEWEST_FIRST}) AS symbol, sum(balance) AS total_balance,
    count(*) AS wallet_count, max(queried_at) AS last_update,
    sum(balance) FILTER (place = 1) AS latest_total, count(DISTINCT wallet) AS distinct_wallets
FROM (
    SELECT *, row_number() OVER (PARTITION BY wallet, token_address {NEWEST_FIRST}) AS place
    FROM balances WHERE queried_at >= {NOW} - INTERVAL 1 HOUR
)
GROUP BY token_address
"""

CHANGE_24H = f"""
SELECT wallet, token_address, latest.balance AS balance_now, earlier.balance AS balance_24h_ago,
    latest.balance - earlier.balance AS difference
FROM {HOLDINGS} latest
JOIN {_latest_snapshots_where(f"queried_at <= {NOW} - INTERVAL 24 HOUR")} earlier
USING (wallet, token_address)
"""

SIGNIFICANT_MOVES = f"""
SELECT wallet, token_address, latest.symbol, latest.balance AS current_balance,
    earlier.balance AS previous_balance,
    round({percent("latest.balance", "earlier.balance")}, 2) AS change_percent
FROM {_latest_snapshots_where(f"queried_at >= {NOW} - INTERVAL 2 HOUR")} latest
JOIN {_latest_snapshots_where(f"queried_at BETWEEN {NOW} - INTERVAL 26 HOUR AND {NOW} - INTERVAL 23 HOUR")}
    earlier USING (wallet, token_address)
WHERE {is_significant_move("latest.balance", "earlier.balance")}
ORDER BY change_percent DESC
"""

MOVES_BACKTEST = f"""
WITH checks AS (
    SELECT DISTINCT day + INTERVAL 750 MINUTE + INTERVAL 24 HOUR * unnest([0, 1, 2]) AS checked_at
    FROM (SELECT DISTINCT {DAY} AS day FROM balances)
)
SELECT checked_at, wallet, token_address, latest.balance AS current_balance,
    earlier.balance AS previous_balance,
    {percent("latest.balance", "earlier.balance")} AS change_percent
FROM {_latest_snapshots_before_check(2, 0)} latest
JOIN {_latest_snapshots_before_check(26, 23)} earlier USING (checked_at, wallet, token_address)
WHERE {is_significant_move("latest.balance", "earlier.balance")}
"""

BALANCE_INTERVALS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY wallet, token_address ORDER BY queried_at)
        - row_number() OVER (PARTITION BY wallet, token_address, balance ORDER BY queried_at) streak
    FROM {newest("wallet, token_address, queried_at")}
)
SELECT wallet, token_address, min(queried_at) AS valid_from,
    lead(valid_from) OVER (PARTITION BY wallet, token_address ORDER BY valid_from) AS valid_to,
    max(queried_at) AS last_seen, balance, count(*) AS observations
FROM numbered GROUP BY wallet, token_address, balance, streak
"""

DUPLICATE_OBSERVATIONS = """
SELECT wallet, token_address, queried_at, count(*) AS copies, max(id) AS kept_id,
    arg_max(balance, id) AS kept_balance, min(balance) AS min_balance, max(balance) AS max_balance,
    count(DISTINCT balance) > 1 AS conflicting
FROM balances GROUP BY wallet, token_address, queried_at HAVING copies > 1
"""

LATE_ARRIVALS = f"""
SELECT date, count(*) AS records, count(*) FILTER (hours > 1) AS over_an_hour_late,
    count(*) FILTER (hours > 24) AS over_a_day_late, max(hours) AS max_lag_hours
FROM (
    SELECT {DATE} AS date,
        (max(epoch_us(queried_at)) OVER (ORDER BY id) - epoch_us(queried_at)) / 3600e6 AS hours
    FROM balances
)
GROUP BY date
"""

TOKEN_METADATA_HISTORY = f"""
SELECT token_address, symbol, decimals, count(*) AS records, count(DISTINCT wallet) AS wallets,
    min(queried_at) AS first_seen, max(queried_at) AS last_seen,
    bool_or(id IN (SELECT id FROM {newest("token_address")})) AS is_current,
    (SELECT count(DISTINCT token_address) FROM balances WHERE symbol = own.symbol) symbol_contracts
FROM balances own GROUP BY token_address, symbol, decimals
"""

_OLDEST_FIRST = "ORDER BY queried_at, id"

ADHOC_SQL = f"""
WITH ends AS (
    SELECT wallet, token_address, {canonical("token_address")} AS canonical_token,
        min({DAY}) AS first_day, max({WEEK}) AS last_week,
        {days(f"min({DAY})", f"max({DAY})")} AS days,
        first({SCALED_AMOUNT} {_OLDEST_FIRST}) AS start_amount,
        first({SCALED_AMOUNT} {NEWEST_FIRST}) AS end_amount
    FROM balances
    WHERE queried_at >= '2025-11-01 00:00:00+00' AND queried_at < '2026-01-01 00:00:00+00'
    GROUP BY wallet, token_address
)
SELECT *, end_amount - start_amount AS change,
    if(change IS NULL, NULL, {percent("end_amount", "start_amount")}) AS change_percent,
    if(change IS NULL, NULL, coalesce({double("change")} / nullif(days, 0), 0)) AS daily_avg_change,
    if(change IS NULL, NULL, {apy(ratio("end_amount", "start_amount"), "days")}) AS apy
FROM ends
"""

TIME_WEIGHTED_BALANCES = f"""
WITH stood AS (
    SELECT wallet, token_address, balance, queried_at AT TIME ZONE 'UTC' AS begins,
        lead(begins) OVER (PARTITION BY wallet, token_address ORDER BY queried_at) AS ends
    FROM {newest("wallet, token_address, queried_at")}
), by_month AS (
    SELECT *, unnest(range(date_trunc('month', begins), ends, INTERVAL 1 MONTH)) AS opens FROM stood
), weighted AS (
    SELECT *, epoch_us(least(ends, opens + INTERVAL 1 MONTH)) - epoch_us(greatest(begins, opens))
        AS weight
    FROM by_month
)
SELECT wallet, token_address, opens AT TIME ZONE 'UTC' AS month,
    sum(weight)::BIGINT AS covered_micros,
    fsum({double("balance")} * weight) / covered_micros AS average_balance,
    min(balance) AS min_balance, max(balance) AS max_balance
FROM weighted GROUP BY wallet, token_address, opens
"""
