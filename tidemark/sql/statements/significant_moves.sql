-- The balances of the last 2 hours before :now that lie more than :percent from those of 23 to 26
-- hours before it, largest rise first.
WITH aged AS (
    SELECT *,
        queried_at >= hours_before(:now, 2) AS is_recent,
        queried_at <= hours_before(:now, 23) AS is_previous
    FROM token_balances
    WHERE queried_at >= hours_before(:now, 26)
), compared AS (
    SELECT wallet, token_address,
        max_by(symbol, (queried_at, id)) FILTER (WHERE is_recent) AS symbol,
        max_by(balance, (queried_at, id)) FILTER (WHERE is_recent) AS current_balance,
        max_by(balance, (queried_at, id)) FILTER (WHERE is_previous) AS previous_balance
    FROM aged
    WHERE is_recent OR is_previous
    GROUP BY wallet, token_address
)
SELECT *, rounded_change_percent(current_balance, previous_balance) AS change_percent
FROM compared
WHERE previous_balance != 0 AND moved_beyond(current_balance, previous_balance, :percent)
ORDER BY change_percent DESC
