-- Each wallet and token's newest balance against the one in force 24 hours before :now.
WITH compared AS (
    SELECT wallet, token_address,
        max_by(balance, (queried_at, id)) AS balance_now,
        max_by(balance, if(is_earlier, (queried_at, id), NULL)) AS balance_24h_ago
    FROM (SELECT *, queried_at <= hours_before(:now, 24) AS is_earlier FROM token_balances)
    GROUP BY wallet, token_address
)
SELECT *, balance_now - balance_24h_ago AS difference
FROM compared
WHERE balance_24h_ago IS NOT NULL
