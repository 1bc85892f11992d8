"""DuckDB reference queries for each streaming job's result after all input is processed."""

from tidemark.plans.common_sql import (
    DAY,
    HOLDINGS,
    INCOMING_SNAPSHOTS,
    DAILY_BALANCE_CHANGES,
    WEEK,
    is_significant_move,
    percent,
    latest_merged_snapshots,
)
from tidemark.plans.ingestion_sql import ASSEMBLE_SNAPSHOTS
from tidemark.plans.reports_sql import (
    DAILY_AND_WEEKLY_CLOSES,
    LATEST_BALANCES,
    weekly_comparison,
)

STREAM_LATEST_BALANCES = LATEST_BALANCES

STREAM_DASHBOARD = """
SELECT count(DISTINCT wallet) AS wallet_count, count(DISTINCT symbol) AS token_count,
    count(*) AS records, max(queried_at) AS last_query
FROM balances
"""

STREAM_TOKEN_HOLDINGS = f"""
SELECT token_address, count(*) AS wallets, count(*) FILTER (balance > 0) AS holders,
    sum(balance) AS total_balance, max(queried_at) AS last_update
FROM {HOLDINGS} GROUP BY token_address
"""

STREAM_CLOSES = f"""
SELECT grain, bucket, wallet, symbol, token_address, balance, queried_at
FROM {DAILY_AND_WEEKLY_CLOSES}
"""

# The watermark advances only between micro-batches, so input available at startup is never late.
STREAM_WATERMARKED_CLOSES = STREAM_CLOSES

STREAM_FINAL_CLOSES = f"""
SELECT wallet, symbol, day,
    last(balance ORDER BY queried_at, batch_id, ordinal) FILTER (in_time) AS balance,
    max(queried_at) FILTER (in_time) AS queried_at,
    count(*) FILTER (in_time) AS accepted, count(*) FILTER (NOT in_time) AS too_late
FROM (SELECT *, {DAY} AS day, received_at <= day + INTERVAL 72 HOUR AS in_time FROM {INCOMING_SNAPSHOTS})
GROUP BY wallet, symbol, day
"""

STREAM_WEEKLY_REPORT = f"""
SELECT * EXCLUDE (token_address, daily_avg_change, apy) FROM ({weekly_comparison(latest_merged_snapshots(WEEK), 2)})
"""

STREAM_MOVE_ALERTS = f"""
SELECT wallet, token_address, day, balance AS current_balance, previous AS previous_balance,
    {percent("balance", "previous")} AS change_percent
FROM {DAILY_BALANCE_CHANGES} WHERE gap = 1 AND {is_significant_move("balance", "previous")}
"""

STREAM_FEED_SESSIONS = """
WITH paused AS (
    SELECT wallet, queried_at, queried_at - INTERVAL 24 HOUR
        > lag(queried_at) OVER (PARTITION BY wallet ORDER BY queried_at) AS after_pause
    FROM balances
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY wallet ORDER BY queried_at) AS number
    FROM paused
)
SELECT wallet, min(queried_at) AS first_query, max(queried_at) AS last_query, count(*) AS records
FROM numbered GROUP BY wallet, number
"""

STREAM_ENDPOINT_ERRORS = """
SELECT endpoint, date_trunc('minute', called_at) - INTERVAL 1 MINUTE * back AS period_start,
    count(*) AS calls, count(error) AS failures, count(error) / count(*) AS error_rate,
    max(latency_ms) AS max_latency_ms
FROM (SELECT DISTINCT *, unnest(range(5)) AS back FROM rpc_calls WHERE endpoint IS NOT NULL)
GROUP BY 1, 2
"""

FOLLOW_STORE = f"""
WITH stages AS (
    SELECT 0 AS stage, NULL AS run_at
    UNION ALL
    SELECT (row_number() OVER (ORDER BY run_at))::INT, run_at FROM rpc_calls GROUP BY run_at
), stored AS (
    SELECT 0 AS stored_in, wallet, symbol, queried_at FROM balances
    UNION ALL
    SELECT stage, wallet, symbol, queried_at
    FROM ({ASSEMBLE_SNAPSHOTS}) JOIN stages USING (run_at) WHERE reason IS NULL
)
SELECT stage, run_at, count(*) FILTER (stored_in = stage) AS new_records,
    count(stored_in) AS records, count(DISTINCT wallet) AS wallet_count,
    count(DISTINCT symbol) AS token_count, max(queried_at) AS last_query
FROM stages LEFT JOIN stored ON stored_in <= stage GROUP BY stage, run_at
"""
