SELECT city, row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, click_product_id)::INTEGER AS rank,
    click_product_id AS product_id, count(*) AS click_count, count(DISTINCT user_id) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY city) AS share
FROM actions JOIN (SELECT DISTINCT user_id, city FROM user_info WHERE city != '') USING (user_id)
WHERE click_product_id IS NOT NULL GROUP BY city, click_product_id QUALIFY rank <= 3
