"""DuckDB reference queries for API requests and balance lookups."""

from tidemark.plans.common_sql import (
    DAY,
    NEWEST_FIRST,
    NOW,
    WEEK,
    with_bucket_age,
    apy,
    closes,
    days,
    double,
    newest,
    percent,
    ratio,
)
from tidemark.plans.reports_sql import FIRST_AND_LAST, TOTAL_CHANGE


def _parse_size(text_col: str, min_size: int, max_size: int, default: int) -> str:
    return f"""CASE
        WHEN coalesce({text_col}, '') = '' THEN {default}
        WHEN regexp_full_match({text_col}, '[+-]?[0-9]+')
            AND TRY_CAST({text_col} AS BIGINT) BETWEEN {min_size} AND {max_size} THEN {text_col}::BIGINT
    END"""


def _address_matches(address_col: str) -> str:
    return f"lower(stored.{address_col}) = lower(trim(asked.{address_col}, ' '))"


VALIDATE_REQUESTS = f"""
WITH sized AS (
    SELECT *, CASE
        WHEN route = 'balances' THEN {_parse_size("limit_text", 1, 2**63 - 1, 100)}
        WHEN route = 'report/weekly' THEN {_parse_size("weeks_text", 2, 52, 2)}
        WHEN route = 'yield/weekly' THEN {_parse_size("weeks_text", 2, 52, 8)}
        WHEN route IN ('report/daily', 'yield/daily') THEN {_parse_size("days_text", 2, 365, 31)}
    END AS size,
    regexp_full_match(route, 'balances/latest|(balances|report|yield)/(daily|weekly)') AS of_wallet
    FROM api_requests
), checked AS (
    SELECT *, CASE
        WHEN NOT of_wallet AND route NOT IN ('dashboard', 'wallets', 'balances') THEN 'route'
        WHEN of_wallet AND coalesce(wallet, '') = '' THEN 'wallet'
        WHEN size IS NOT NULL THEN NULL
        WHEN route = 'balances' THEN 'limit'
        WHEN route IN ('report/weekly', 'yield/weekly') THEN 'weeks'
        WHEN route IN ('report/daily', 'yield/daily') THEN 'days'
    END AS problem
    FROM sized
)
SELECT request_id, CASE WHEN problem IS NULL THEN 200 WHEN problem = 'route' THEN 404 ELSE 400 END
    AS status, problem, CASE WHEN problem IS NULL THEN size END AS bound_size
FROM checked
"""

GOOD_REQUESTS = f"""(
    FROM api_requests JOIN ({VALIDATE_REQUESTS}) USING (request_id) WHERE status = 200
)"""

ANSWER_HISTORY_REQUESTS = f"""
SELECT request_id, row_number() OVER (PARTITION BY request_id {NEWEST_FIRST}) AS ordinal,
    stored.* EXCLUDE (raw_balance)
FROM {GOOD_REQUESTS} asked JOIN balances stored
    ON coalesce(lower(asked.wallet), '') IN ('', stored.wallet)
    AND coalesce(asked.symbol, '') IN ('', stored.symbol)
WHERE route = 'balances'
QUALIFY ordinal <= bound_size
"""

ANSWER_BALANCE_REQUESTS = f"""
WITH answers AS (
    SELECT 'balances/daily' AS route, * FROM {closes(DAY)}
    UNION ALL SELECT 'balances/weekly', * FROM {closes(WEEK)}
    UNION ALL SELECT 'balances/latest', *, NULL FROM {newest("wallet, symbol")}
)
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY bucket DESC, answers.symbol) AS ordinal,
    asked.route, bucket, answers.wallet, token_address, answers.symbol, decimals, balance,
    queried_at
FROM {GOOD_REQUESTS} asked
JOIN answers ON asked.route = answers.route AND lower(asked.wallet) = answers.wallet
"""


def _requested_closes(route: str, bucket_expr: str) -> str:
    return f"""(
        SELECT request_id, kept.* FROM {GOOD_REQUESTS} asked JOIN {with_bucket_age(closes(bucket_expr))} kept
            ON route = '{route}' AND lower(asked.wallet) = kept.wallet AND age <= bound_size
    )"""


ANSWER_DAILY_REPORT_REQUESTS = f"""
SELECT *, current_balance - previous_balance AS change,
    {percent("current_balance", "previous_balance")} AS change_percent,
    {apy(ratio("current_balance", "previous_balance"), "1")} AS apy
FROM (
    SELECT request_id, symbol, token_address, bucket AS day, balance AS current_balance,
        lag(balance) OVER (PARTITION BY request_id, symbol ORDER BY bucket) AS previous_balance
    FROM {_requested_closes("report/daily", DAY)}
)
WHERE previous_balance IS NOT NULL
"""

ANSWER_WEEKLY_REPORT_REQUESTS = f"""
SELECT request_id, symbol, token_address, from_date AS week_start,
    to_date + INTERVAL 168 HOUR AS week_end, end_balance AS current_balance,
    if(from_date < to_date, start_balance, 0) AS previous_balance, {TOTAL_CHANGE},
    coalesce({double("change")} / nullif({days("from_date", "to_date")}, 0), 0) AS daily_avg_change,
    {apy(ratio("end_balance", "start_balance"), days("from_date", "to_date"))} AS apy
FROM (
    SELECT request_id, symbol, {FIRST_AND_LAST}
    FROM {_requested_closes("report/weekly", WEEK)} GROUP BY ALL
)
"""

ANSWER_REPORT_REQUESTS = f"""
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY symbol, bucket DESC) AS ordinal,
    * EXCLUDE (request_id)
FROM (
    SELECT 'report/weekly' AS route, * RENAME (week_start AS bucket)
    FROM ({ANSWER_WEEKLY_REPORT_REQUESTS})
    UNION ALL BY NAME
    SELECT 'report/daily' AS route, * RENAME (day AS bucket) FROM ({ANSWER_DAILY_REPORT_REQUESTS})
)
"""

ANSWER_YIELD_REQUESTS = f"""
WITH period_closes AS (
    SELECT 'yield/daily' AS route, * FROM {with_bucket_age(closes(DAY))}
    UNION ALL SELECT 'yield/weekly', * FROM {with_bucket_age(closes(WEEK))}
), spans AS (
    SELECT request_id, asked.route, kept.symbol, {FIRST_AND_LAST}
    FROM {GOOD_REQUESTS} asked JOIN period_closes kept
        ON asked.route = kept.route AND lower(asked.wallet) = kept.wallet AND age <= bound_size
    GROUP BY ALL HAVING count(*) > 1
)
SELECT * EXCLUDE (route)
    REPLACE (to_date + INTERVAL 168 HOUR * (route = 'yield/weekly')::INT AS to_date), {TOTAL_CHANGE}
FROM spans
"""

POINT_LOOKUPS = f"""
SELECT lookup_id, queried_at, balance, symbol
FROM balance_lookups asked JOIN balances stored ON {_address_matches("wallet")} AND {_address_matches("token_address")}
WHERE kind = 'point' AND (to_at IS NULL OR queried_at <= to_at)
QUALIFY row_number() OVER (PARTITION BY lookup_id {NEWEST_FIRST}) = 1
"""

TOKEN_HISTORY = f"""
SELECT lookup_id, row_number() OVER (PARTITION BY lookup_id {NEWEST_FIRST}) AS ordinal,
    queried_at, balance, symbol
FROM balance_lookups asked JOIN balances stored ON {_address_matches("wallet")} AND {_address_matches("token_address")}
WHERE kind = 'history' AND queried_at >= {NOW} - INTERVAL 168 HOUR
"""

WALLET_SNAPSHOT = f"""
SELECT lookup_id,
    row_number() OVER (PARTITION BY lookup_id ORDER BY symbol, queried_at, id) AS ordinal,
    symbol, balance, queried_at
FROM balance_lookups asked JOIN balances stored ON {_address_matches("wallet")}
WHERE kind = 'range' AND queried_at >= from_at AND queried_at < to_at
"""
