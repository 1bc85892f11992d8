-- How each wallet's holding of each token grew from its first to its last snapshot from :since up
-- to, but not including, :until. Amounts are scaled anew from the raw values.
WITH ends AS (
    SELECT wallet, token_address,
        min(struct(queried_at, id, raw_balance, decimals)) AS opening,
        max(struct(queried_at, id, raw_balance, decimals)) AS closing
    FROM token_balances
    WHERE queried_at >= :since AND queried_at < :until
    GROUP BY wallet, token_address
), scaled AS (
    SELECT wallet, token_address,
        canonical_address(token_address) AS canonical_token,
        day_bucket(opening.queried_at) AS first_day,
        week_bucket(closing.queried_at) AS last_week,
        days_between(opening.queried_at, closing.queried_at) AS days,
        scale_amount(opening.raw_balance, opening.decimals) AS start_amount,
        scale_amount(closing.raw_balance, closing.decimals) AS end_amount
    FROM ends
)
SELECT *,
    end_amount - start_amount AS change,
    nvl2(change, change_percent(end_amount, start_amount), NULL) AS change_percent,
    nvl2(change, daily_avg_change(end_amount - start_amount, days), NULL) AS daily_avg_change,
    nvl2(change, apy(end_amount, start_amount, days), NULL) AS apy
FROM scaled
