SELECT date_trunc('hour', valid_time) AS hour_start, city, count(*) AS actions, count(keyword) AS searches,
    count(click_product_id) AS product_clicks, count(*) FILTER (len(paid_products) > 0) AS payments
FROM actions LEFT JOIN (SELECT user_id, min(nullif(city, '')) AS city FROM user_info GROUP BY user_id) USING (user_id)
WHERE valid_time IS NOT NULL GROUP BY hour_start, city
