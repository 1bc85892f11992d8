"""DuckDB reference queries for balances, reports and page data."""

from tidemark.plans.common_sql import (
    DAY,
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

FIRST_AND_LAST = """
    arg_max(token_address, bucket) AS token_address,
    min(bucket) AS from_date, max(bucket) AS to_date,
    arg_min(balance, bucket) AS start_balance, arg_max(balance, bucket) AS end_balance
"""
TOTAL_CHANGE = f"""
    end_balance - start_balance AS change,
    {percent("end_balance", "start_balance")} AS change_percent
"""


def spans(closes_sql: str, num_buckets: int) -> str:
    """Build a subquery for each symbol's first and last close in a wallet's latest buckets."""
    return f"""(
        SELECT wallet, symbol, {FIRST_AND_LAST} FROM {with_bucket_age(closes_sql)}
        WHERE age <= {num_buckets} GROUP BY wallet, symbol
    )"""


def weekly_comparison(weekly_closes_sql: str, weeks: int) -> str:
    """Build the weekly report query over the given closes."""
    elapsed_days = days("from_date", "to_date")
    return f"""
    SELECT wallet, symbol, token_address, from_date AS week_start,
        to_date + INTERVAL 168 HOUR AS week_end, end_balance AS current_balance,
        if(from_date < to_date, start_balance, 0) AS previous_balance, {TOTAL_CHANGE},
        coalesce({double("change")} / nullif({elapsed_days}, 0), 0) AS daily_avg_change,
        {apy(ratio("end_balance", "start_balance"), elapsed_days)} AS apy
    FROM {spans(weekly_closes_sql, weeks)}
    """


def _format_sign(value_expr: str) -> str:
    return f"CASE WHEN {value_expr} > 0 THEN '+' WHEN {value_expr} < 0 THEN '-' ELSE '' END"


def _format_date(timestamp_expr: str, pattern: str) -> str:
    return f"strftime({timestamp_expr} AT TIME ZONE 'UTC', '{pattern}')"


LATEST_BALANCES = f"""
SELECT wallet, symbol, token_address, balance, queried_at FROM {newest("wallet, symbol")}
"""

LATEST_BY_TOKEN = f"""
SELECT wallet, token_address, symbol, balance, queried_at FROM {newest("wallet, token_address")}
"""

DAILY_BALANCES = f"""
SELECT bucket AS day, wallet, token_address, symbol, decimals, balance, queried_at
FROM {closes(DAY)}
"""

WEEKLY_BALANCES = f"""
SELECT bucket AS week, wallet, token_address, symbol, decimals, balance, queried_at
FROM {closes(WEEK)}
"""

WEEKLY_REPORT = weekly_comparison(closes(WEEK), 2)
EIGHT_WEEK_REPORT = weekly_comparison(closes(WEEK), 8)

DAILY_REPORT = f"""
SELECT *, current_balance - previous_balance AS change,
    {percent("current_balance", "previous_balance")} AS change_percent,
    {apy(ratio("current_balance", "previous_balance"), "1")} AS apy
FROM (
    SELECT wallet, symbol, token_address, bucket AS day, balance AS current_balance,
        lag(balance) OVER (PARTITION BY wallet, symbol ORDER BY bucket) AS previous_balance
    FROM {with_bucket_age(closes(DAY))} WHERE age <= 31
)
WHERE previous_balance IS NOT NULL
"""

DAILY_YIELD = (
    f"SELECT *, {TOTAL_CHANGE} FROM {spans(closes(DAY), 31)} WHERE from_date < to_date"
)

WEEKLY_YIELD = f"""
SELECT * REPLACE (to_date + INTERVAL 168 HOUR AS to_date), {TOTAL_CHANGE}
FROM {spans(closes(WEEK), 8)} WHERE from_date < to_date
"""

WALLET_PAGES = f"""
SELECT wallet, latest, coalesce(weekly, []) AS weekly, coalesce(daily, []) AS daily
FROM (
    SELECT wallet, list(struct_pack(symbol, balance, queried_at) ORDER BY symbol) AS latest
    FROM ({LATEST_BALANCES}) GROUP BY wallet
)
LEFT JOIN (
    SELECT wallet,
        list(struct_pack(symbol, previous_balance, current_balance, change) ORDER BY symbol) weekly
    FROM ({EIGHT_WEEK_REPORT}) GROUP BY wallet
) USING (wallet)
LEFT JOIN (
    SELECT wallet,
        list(struct_pack(symbol, day, current_balance, change) ORDER BY symbol, day DESC) AS daily
    FROM ({DAILY_REPORT}) GROUP BY wallet
) USING (wallet)
"""

DAILY_AND_WEEKLY_CLOSES = f"""(
    SELECT 'day' AS grain, * FROM {closes(DAY)} UNION ALL SELECT 'week', * FROM {closes(WEEK)}
)"""

CHART_SERIES = f"""
SELECT wallet, symbol, grain,
    list(struct_pack(x := bucket, y := {double("balance")}) ORDER BY bucket) AS points
FROM {DAILY_AND_WEEKLY_CLOSES} GROUP BY ALL
"""

PAGE_PERIOD_YIELD = f"""
SELECT *, {TOTAL_CHANGE} FROM (
    SELECT wallet, symbol, grain, min(dated) AS from_date, max(dated) AS to_date,
        arg_min(previous_balance, dated) AS start_balance,
        arg_max(current_balance, dated) AS end_balance
    FROM (
        SELECT *, 'day' AS grain, day AS dated FROM ({DAILY_REPORT})
        UNION ALL BY NAME SELECT *, 'week' AS grain, week_start AS dated FROM ({EIGHT_WEEK_REPORT})
    )
    GROUP BY ALL
)
"""

# The trailing digits of very large percentages differ between engines, so these queries return
# change_percent and apy as numbers instead of formatted strings.
_REPORT_TEXTS = f"""
    wallet, symbol,
    if(length(wallet) > 12, wallet[:6] || '...' || wallet[-4:], wallet) AS short_wallet,
    round(previous_balance, 6)::VARCHAR AS previous_text,
    round(current_balance, 6)::VARCHAR AS current_text,
    {_format_sign("change")} || abs(round(change, 6))::VARCHAR AS change_text, change_percent, apy
"""

WEEKLY_REPORT_TEXTS = f"""
SELECT {_REPORT_TEXTS},
    {_format_date("week_start", "%b %-d")} || ' \N{EN DASH} '
        || {_format_date("week_end", "%b %-d, %Y")} AS week_text
FROM ({EIGHT_WEEK_REPORT})
"""

DAILY_REPORT_TEXTS = f"""
SELECT {_REPORT_TEXTS}, {_format_date("day", "%b %-d, %Y")} AS day_text FROM ({DAILY_REPORT})
"""

_PUBLISHED_TABLES = {
    "closes": (f"FROM {closes(DAY, 'wallet, token_address, symbol')}", "balance"),
    "latest_balances": (LATEST_BALANCES, "balance"),
    "latest_by_token": (LATEST_BY_TOKEN, "balance"),
    "daily_balances": (DAILY_BALANCES, "balance"),
    "weekly_balances": (WEEKLY_BALANCES, "balance"),
    "daily_report": (DAILY_REPORT, "change"),
    "weekly_report": (WEEKLY_REPORT, "change"),
    "daily_yield": (DAILY_YIELD, "change"),
    "weekly_yield": (WEEKLY_YIELD, "change"),
}
PUBLISH_REPORTS = "UNION ALL".join(f"""
    SELECT '{name}' AS table_name, wallet, count(*) AS records, count(DISTINCT symbol) AS symbols,
        min({amount_col})::DECIMAL(38, 18) AS min_amount, max({amount_col})::DECIMAL(38, 18) AS max_amount
    FROM ({query}) GROUP BY wallet
    """ for name, (query, amount_col) in _PUBLISHED_TABLES.items())
