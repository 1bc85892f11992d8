"""DuckDB reference queries for service health, polling runs, RPC endpoints and the balance feed."""

from tidemark.plans.common_sql import (
    DECODED_CALLS,
    VALID_ENDPOINTS,
    NOW,
    TARGETS,
    canonical,
)
from tidemark.plans.defaults import HISTORY_START, SCHEDULE

_LAST_CALL_FIRST = "ORDER BY called_at DESC, call_id DESC"
_LAST_ERROR = f"first(error {_LAST_CALL_FIRST}) FILTER (error IS NOT NULL)"
_ENDPOINT_CALLS = "(SELECT DISTINCT * FROM rpc_calls WHERE endpoint IS NOT NULL)"
_CANONICAL_PAIR = (
    f"{canonical('wallet')} AS wallet, {canonical('token_address')} AS token_address"
)

_LAST_FINISHED_RUN = """(
    SELECT max(finished_at) AS ended,
        first(succeeded ORDER BY finished_at DESC, run_id DESC) AS ended_well
    FROM poll_runs WHERE finished_at IS NOT NULL
)"""
_RUN_FAILED_OR_STALE = f"NOT ended_well OR ended < {NOW} - INTERVAL 24 HOUR"

_POLLS = f"""(
    SELECT run_at, queried_at, {_CANONICAL_PAIR}, ok FROM (
        SELECT run_at, queried_at, wallet, token_address,
            count(raw_balance) > 0 AND count(symbol) > 0 AS ok
        FROM {DECODED_CALLS} GROUP BY ALL
    )
)"""

_OVERDUE_SLOTS = f"""(
    SELECT local_time AT TIME ZONE '{SCHEDULE.zone}' AS slot_at,
        (local_time + INTERVAL 12 HOUR) AT TIME ZONE '{SCHEDULE.zone}' AS slot_end
    FROM range(
        TIMESTAMP '{HISTORY_START.date()}', {NOW}::DATE + INTERVAL 2 DAY, INTERVAL 12 HOUR
    ) AS clock(local_time)
    WHERE slot_at >= TIMESTAMPTZ '{HISTORY_START}' AND slot_at < {NOW} - INTERVAL 2 MINUTE
)"""

_LAST_RUN_WITH_FALLBACK = f"""
SELECT coalesce(ended, newest) AS last_run_at,
    coalesce(ended_well, CASE WHEN newest IS NOT NULL THEN true END) AS last_run_ok
FROM {_LAST_FINISHED_RUN}, (SELECT max(queried_at) AS newest FROM balances)
"""

LAST_RUN = f"SELECT last_run_at, last_run_ok IS TRUE AS last_run_ok FROM ({_LAST_RUN_WITH_FALLBACK})"

DASHBOARD_SUMMARY = f"""
SELECT if({_RUN_FAILED_OR_STALE}, 'degraded', 'ok') AS status, last_run_at, last_run_ok,
    (SELECT count(DISTINCT wallet) FROM balances) AS wallet_count,
    (SELECT count(DISTINCT symbol) FROM balances) AS token_count
FROM {_LAST_FINISHED_RUN}, ({_LAST_RUN_WITH_FALLBACK})
"""

RECORD_RUN_STATE = f"""
SELECT 'backfilled' AS stage, max(queried_at) AS last_run_at, count(*) > 0 AS succeeded
FROM balances
UNION ALL SELECT 'current', last_run_at, coalesce(last_run_ok, false) FROM ({LAST_RUN})
"""

ENDPOINT_HEALTH = f"""
SELECT endpoint, endpoint IN (FROM {VALID_ENDPOINTS}) AS configured,
    first(error {_LAST_CALL_FIRST}) IS NULL AS healthy, count(call_id) AS calls,
    count(error) AS failures, count(error) / nullif(count(call_id), 0) AS error_rate,
    max(called_at) AS last_called_at, {_LAST_ERROR} AS last_error
FROM (FROM {_ENDPOINT_CALLS} FULL JOIN {VALID_ENDPOINTS} USING (endpoint)) GROUP BY endpoint
"""

HEALTH_CHECK = f"""
WITH nodes AS (
    SELECT count(*) FILTER (healthy) AS healthy_endpoints, count(*) AS total_endpoints,
        CASE healthy_endpoints WHEN 0 THEN 'error' WHEN total_endpoints THEN 'ok' ELSE 'degraded'
        END AS rpc_status
    FROM ({ENDPOINT_HEALTH}) WHERE configured
), daemon AS (
    SELECT *, if(
        {_RUN_FAILED_OR_STALE}
        OR (SELECT max(run_at) FROM poll_runs) < (SELECT max(slot_at) FROM {_OVERDUE_SLOTS}),
        'degraded', 'ok'
    ) AS daemon_status
    FROM {_LAST_FINISHED_RUN}
)
SELECT if(rpc_status = 'ok', daemon_status, rpc_status) AS status, rpc_status, healthy_endpoints,
    total_endpoints, daemon_status, ended AS last_run_at, ended_well AS last_run_ok
FROM nodes, daemon
"""

RUN_LOG = f"""
WITH attempted AS (
    SELECT run_at, count(*) AS pairs, count(*) FILTER (NOT ok) AS failed FROM (
        SELECT run_at, wallet, token_address, bool_or(ok) AS ok
        FROM {_POLLS} JOIN {TARGETS} USING (wallet, token_address) GROUP BY ALL
    )
    GROUP BY run_at
)
SELECT run_at, last_run_at, coalesce(pairs, 0) = (SELECT count(*) FROM {TARGETS}) AS succeeded,
    coalesce(pairs, 0) AS attempted_pairs, coalesce(failed, 0) AS failed_pairs
FROM (SELECT run_at, max(queried_at) AS last_run_at FROM rpc_calls GROUP BY run_at)
LEFT JOIN attempted USING (run_at)
"""

POLL_OUTCOMES = f"""
SELECT run_at, queried_at, wallet, token_address,
    CASE 0 WHEN count(raw_balance) THEN 'no_balance' WHEN count(symbol) THEN 'no_symbol'
        WHEN count(decimals) THEN 'fallback' ELSE 'complete' END AS outcome,
    count(*) AS attempts, count(*) FILTER (attempt > 1) AS retries,
    count(DISTINCT endpoint) AS endpoints, {_LAST_ERROR} AS last_error
FROM {DECODED_CALLS} GROUP BY 1, 2, 3, 4
"""

FEED_FRESHNESS = f"""
SELECT wallet, token_address, max(queried_at) AS last_poll_at,
    first(ok ORDER BY queried_at DESC, ok DESC) AS last_poll_ok,
    if(NOT last_poll_ok OR last_poll_at < {NOW} - INTERVAL 24 HOUR, 'degraded', 'ok') AS status
FROM {TARGETS} LEFT JOIN {_POLLS} USING (wallet, token_address) GROUP BY wallet, token_address
"""

MISSED_POLLS = f"""
WITH seen AS (SELECT {_CANONICAL_PAIR}, queried_at FROM balances),
audited AS (
    SELECT wallet, token_address, min(queried_at) AS first_query
    FROM seen JOIN {TARGETS} USING (wallet, token_address) GROUP BY ALL
)
SELECT wallet, token_address, slot_at FROM audited JOIN {_OVERDUE_SLOTS} ON slot_at > first_query
EXCEPT
SELECT wallet, token_address, slot_at
FROM seen JOIN {_OVERDUE_SLOTS} ON queried_at >= slot_at AND queried_at < slot_end
"""

SLOT_COVERAGE = f"""
SELECT *, wallets / greatest(active_wallets, 1) AS covered_share, CASE
    WHEN good_runs > 0 AND covered_share >= 0.1 THEN 'ok' WHEN good_runs > 0 THEN 'empty'
    WHEN runs > 0 THEN 'failed' WHEN covered_share >= 0.1 THEN 'unnoted' ELSE 'skipped'
END AS verdict
FROM (
    SELECT slot_at, count(run_id) AS runs, count(*) FILTER (succeeded) AS good_runs
    FROM {_OVERDUE_SLOTS} LEFT JOIN poll_runs ON run_at >= slot_at AND run_at < slot_end
    GROUP BY slot_at
) JOIN (
    SELECT slot_at, count(id) AS records, count(DISTINCT wallet) AS wallets
    FROM {_OVERDUE_SLOTS} LEFT JOIN balances ON queried_at >= slot_at AND queried_at < slot_end
    GROUP BY slot_at
) USING (slot_at) JOIN (
    SELECT slot_at, count(wallet) AS active_wallets
    FROM {_OVERDUE_SLOTS} LEFT JOIN (
        SELECT wallet, min(queried_at) AS since, max(queried_at) + INTERVAL 168 HOUR AS through
        FROM balances GROUP BY wallet
    ) ON since < slot_end AND through >= slot_at
    GROUP BY slot_at
) USING (slot_at)
"""

WATCHLIST_COVERAGE = f"""
SELECT wallet, token_address,
    CASE WHEN watched.wallet IS NULL THEN 'unwatched' WHEN stored.wallet IS NULL
        THEN 'never_stored' ELSE 'covered' END AS coverage,
    coalesce(stored.records, 0) AS records, last_query
FROM {TARGETS} watched
FULL JOIN (
    SELECT lower(wallet) AS wallet, lower(token_address) AS token_address, count(*) AS records,
        max(queried_at) AS last_query
    FROM balances GROUP BY 1, 2
) stored USING (wallet, token_address)
"""

ENDPOINT_OUTAGES = f"""
WITH ordered AS (
    SELECT *, lead(called_at) OVER calls AS next_at, row_number() OVER calls
        - row_number() OVER (PARTITION BY endpoint, error IS NULL ORDER BY called_at, call_id)
        AS streak
    FROM {_ENDPOINT_CALLS} WINDOW calls AS (PARTITION BY endpoint ORDER BY called_at, call_id)
)
SELECT endpoint, first(call_id ORDER BY called_at, call_id) AS first_call_id,
    min(called_at) AS started_at, max(called_at) AS last_failed_at,
    first(next_at {_LAST_CALL_FIRST}) AS recovered_at, count(*) AS failed_calls,
    count(DISTINCT lower(wallet)) AS wallets
FROM ordered WHERE error IS NOT NULL GROUP BY endpoint, streak HAVING failed_calls >= 3
"""

SORTED_CALL_LATENCIES = f"""
SELECT endpoint, method, list(latency_ms ORDER BY latency_ms) AS latencies
FROM {_ENDPOINT_CALLS} WHERE latency_ms IS NOT NULL GROUP BY ALL
"""
