WITH searches AS (
    SELECT user_id, valid_time AS search_time, min(keyword) AS searched FROM actions
    WHERE keyword IS NOT NULL AND valid_time IS NOT NULL GROUP BY ALL
)
SELECT CASE WHEN search_time >= valid_time - INTERVAL 604800 SECONDS THEN searched END AS keyword, count(*) AS payments,
    sum(len(paid_products))::BIGINT AS paid_items, count(DISTINCT actions.user_id) AS buyers
FROM actions ASOF LEFT JOIN searches ON searches.user_id = actions.user_id AND valid_time >= search_time
WHERE actions.user_id IS NOT NULL AND valid_time IS NOT NULL AND len(paid_products) > 0 GROUP BY 1
