WITH breaches AS (
    SELECT user_id, count(*) AS clicks, list(valid_time ORDER BY valid_time)[20] AS twentieth FROM actions
    WHERE user_id IS NOT NULL AND click_product_id IS NOT NULL AND valid_time IS NOT NULL
    GROUP BY user_id, click_product_id, valid_time::DATE HAVING count(*) >= 20
)
SELECT user_id, min(twentieth) AS blocked_at, count(*) AS breaches, max(clicks) AS worst_clicks
FROM breaches GROUP BY user_id
