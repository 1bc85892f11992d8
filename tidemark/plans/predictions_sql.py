"""DuckDB reference queries for the balance forecast and the models' features and labels."""

from tidemark.plans.common_sql import (
    DAILY_BALANCE_CHANGES,
    TOKEN_CLOSES,
    WEEK,
    closes,
    days,
    is_significant_move,
)

_WEEKLY_CLOSES = closes(WEEK, "wallet, token_address")

BALANCE_FORECAST = f"""
WITH recent AS (
    SELECT *, {days("max(day) OVER series", "day")} AS x FROM {TOKEN_CLOSES}
    WINDOW series AS (PARTITION BY wallet, token_address ORDER BY day DESC)
    QUALIFY row_number() OVER series <= 31
), points AS (SELECT *, ln(balance::DOUBLE) AS y FROM recent WHERE balance > 0)
SELECT wallet, token_address, count(*)::INT AS closes_used, exp(regr_slope(y, x)) AS daily_growth,
    max(day) + INTERVAL 168 HOUR AS forecast_day,
    exp(regr_intercept(y, x) + 7 * regr_slope(y, x)) AS forecast_balance
FROM points GROUP BY wallet, token_address HAVING count(*) >= 3 AND max(x) = 0
"""

MOVE_SHARES = f"""
SELECT wallet, avg((is_large AND balance > previous)::INT) AS rise_share,
    avg((is_large AND balance < previous)::INT) AS fall_share
FROM (SELECT *, {is_significant_move("balance", "previous")} AS is_large FROM {DAILY_BALANCE_CHANGES})
WHERE previous > 0 GROUP BY wallet
"""

HELD_OUT_FALLS = f"""
SELECT wallet, token_address, earlier.balance, later.balance < earlier.balance
    AND {is_significant_move("later.balance", "earlier.balance")} AS fell
FROM {_WEEKLY_CLOSES} earlier JOIN {_WEEKLY_CLOSES} later USING (wallet, token_address)
WHERE earlier.bucket = TIMESTAMPTZ '2025-12-22 00:00:00Z' AND earlier.balance > 0
    AND later.bucket = TIMESTAMPTZ '2025-12-29 00:00:00Z'
"""
