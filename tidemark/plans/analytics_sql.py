"""DuckDB reference queries for the holdings, performance and transfer analyses."""

from tidemark.plans.common_sql import (
    DATE,
    HOLDINGS,
    DAILY_BALANCE_CHANGES,
    TOKEN_CLOSES,
    TOKEN_ENTRIES,
    WEEK,
    apy,
    closes,
    days,
    double,
    newest,
    ratio,
    to_base_units,
)

FILLED_DAILY_CLOSES = f"""
WITH calendar AS (
    SELECT wallet, token_address,
        unnest(generate_series(min(day), max(day), INTERVAL 24 HOUR)) AS day
    FROM {TOKEN_CLOSES} GROUP BY wallet, token_address
)
SELECT calendar.*, balance, {days("known.day", "calendar.day")} AS age_days
FROM calendar ASOF JOIN {TOKEN_CLOSES} known USING (wallet, token_address, day)
"""

TOKEN_DAILY_TOTALS = f"""
SELECT token_address, day, count(*) AS wallets, count(*) FILTER (balance > 0) AS holders,
    sum(balance) AS total_balance
FROM ({FILLED_DAILY_CLOSES}) GROUP BY ALL
"""

NET_POSITIONS = f"""
WITH labelled AS (
    SELECT label, arg_min(token_address, token_entry_id) AS token FROM {TOKEN_ENTRIES} GROUP BY 1
), positions AS (
    SELECT wallet, supply.label AS asset,
        coalesce(max(balance) FILTER (lower(token_address) = supply.token), 0) AS supplied,
        coalesce(max(balance) FILTER (lower(token_address) = debt.token), 0) AS borrowed
    FROM labelled supply JOIN labelled debt ON debt.label = supply.label || 'DEBT'
    JOIN {newest("wallet, lower(token_address)")}
        ON lower(token_address) IN (supply.token, debt.token)
    GROUP BY 1, 2
)
SELECT *, supplied - borrowed AS net, {ratio("borrowed", "supplied")} AS debt_ratio FROM positions
"""

TOP_HOLDERS = f"""
SELECT token_address,
    (row_number() OVER (PARTITION BY token_address ORDER BY balance DESC, wallet))::INT AS ordinal,
    wallet, balance,
    {double("balance")} / sum({double("balance")}) OVER (PARTITION BY token_address) AS share
FROM {HOLDINGS} WHERE balance > 0 QUALIFY ordinal <= 10
"""

HOLDER_CONCENTRATION = f"""
WITH ranked AS (
    SELECT token_address, balance, row_number() OVER largest AS place,
        sum({to_base_units("balance")}::BIGNUM) OVER largest AS held,
        sum({to_base_units("balance")}::BIGNUM) OVER token AS total, count(*) OVER token AS holders
    FROM {HOLDINGS} WHERE balance > 0
    WINDOW token AS (PARTITION BY token_address), largest AS (token ORDER BY balance DESC, wallet)
), spreads AS (
    SELECT token_address, sum(abs(one.balance - other.balance)::DOUBLE) / 2 AS spread
    FROM ranked one JOIN ranked other USING (token_address) GROUP BY token_address
)
SELECT token_address, holders, spread / (holders * sum(balance::DOUBLE)) AS gini,
    min(place) FILTER (held + held > total) AS majority_holders,
    sum(balance::DOUBLE) FILTER (place <= ceil(holders / 100)) / sum(balance::DOUBLE)
        AS top_percent_share
FROM ranked JOIN spreads USING (token_address) GROUP BY token_address, holders, spread
"""

APPROX_BALANCE_QUANTILES = f"""
SELECT token_address, week, len(sizes) AS holders, sizes[(holders + 1) // 2] AS p50,
    sizes[(9 * holders + 9) // 10] AS p90, sizes[(99 * holders + 99) // 100] AS p99
FROM (
    SELECT token_address, bucket AS week, list(balance ORDER BY balance) AS sizes
    FROM {closes(WEEK, "wallet, token_address")} WHERE balance > 0 GROUP BY ALL
)
"""

EXACT_ACTIVE_WALLETS = f"""
WITH active AS (
    SELECT DISTINCT token_address, {DATE} AS seen, wallet FROM balances WHERE balance > 0
)
SELECT token_address, date, count(DISTINCT wallet) FILTER (seen = date) AS wallets_1d,
    count(DISTINCT wallet) FILTER (seen > date - 7) AS wallets_7d,
    count(DISTINCT wallet) AS wallets_30d
FROM (SELECT DISTINCT token_address, seen AS date FROM active) JOIN active USING (token_address)
WHERE seen BETWEEN date - 29 AND date GROUP BY token_address, date
"""

CLASSIFIED_STEPS = f"""
SELECT *, balance - previous AS change, {to_base_units("previous")} AS base,
    base < 0 OR {to_base_units("change")} NOT BETWEEN 0 AND gap * (base // 200) + gap * (base % 200) // 200
        AS is_flow
FROM {DAILY_BALANCE_CHANGES}
"""

INTEREST_AND_FLOWS = f"""
SELECT wallet, token_address, arg_min(previous, day) AS start_balance,
    arg_max(balance, day) AS end_balance, sum(if(is_flow, 0, change)) AS interest,
    sum(if(is_flow AND change > 0, change, 0)) AS deposits,
    sum(if(change < 0, -change, 0)) AS withdrawals,
    count(*) FILTER (is_flow AND change <> 0) AS flow_steps
FROM ({CLASSIFIED_STEPS}) GROUP BY wallet, token_address
"""

TOKEN_DAILY_RATES = f"""
SELECT *, {apy("median_ratio", "1")} AS apy FROM (
    SELECT token_address, day, count(*) AS wallets,
        list_sort(list({ratio("balance", "previous")}))[(wallets + 1) // 2] AS median_ratio
    FROM {DAILY_BALANCE_CHANGES} WHERE gap = 1 AND balance > 0 AND previous > 0 GROUP BY token_address, day
)
"""

ROLLING_APY = f"""
SELECT own.*, base.balance AS base_balance, {days("base.day", "own.day")} AS elapsed_days,
    {apy(ratio("own.balance", "base.balance"), "elapsed_days")} AS apy
FROM {TOKEN_CLOSES} own ASOF JOIN {TOKEN_CLOSES} base
    ON own.wallet = base.wallet AND own.token_address = base.token_address
    AND own.day - INTERVAL 168 HOUR >= base.day
"""

MAX_DRAWDOWN = f"""
WITH daily AS {TOKEN_CLOSES}, deepest AS (
    SELECT wallet, token_address, peak.day AS peak_day, peak.balance AS peak_balance,
        trough.day AS trough_day, trough.balance AS trough_balance,
        peak.balance - trough.balance AS drawdown
    FROM daily peak JOIN daily trough USING (wallet, token_address)
    WHERE peak.day < trough.day AND peak.balance > trough.balance
    QUALIFY row_number() OVER (
        PARTITION BY wallet, token_address ORDER BY drawdown DESC, trough_day, peak_day
    ) = 1
)
SELECT deepest.*, min(day) FILTER (day > trough_day AND balance >= peak_balance) AS recovered_day
FROM deepest JOIN daily USING (wallet, token_address) GROUP BY ALL
"""

MATCHED_TRANSFERS = f"""
WITH lone AS (
    SELECT token_address, day, wallet, balance - previous AS change FROM {DAILY_BALANCE_CHANGES} WHERE gap = 1
    QUALIFY count(*) OVER (PARTITION BY token_address, day, change) = 1
)
SELECT rise.token_address, rise.day, rise.change AS amount, fall.wallet AS from_wallet,
    rise.wallet AS to_wallet
FROM lone rise JOIN lone fall ON rise.token_address = fall.token_address
    AND rise.day = fall.day AND rise.change = -fall.change
WHERE rise.change > 0
"""

LINKED_WALLET_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([from_wallet, to_wallet]) AS near, unnest([to_wallet, from_wallet]) AS far
    FROM ({MATCHED_TRANSFERS})
), reachable(wallet, member) AS (
    SELECT DISTINCT wallet, wallet FROM balances
    UNION SELECT wallet, far FROM reachable JOIN links ON member = near
)
SELECT wallet, min(member) AS group_wallet, count(*) AS group_size FROM reachable GROUP BY wallet
"""
