WITH items AS (SELECT user_id, valid_time AS order_time, unnest(ordered_products) AS product_id FROM actions),
payments AS (SELECT user_id, valid_time AS pay_time, unnest(paid_products) AS product_id FROM actions)
SELECT items.*, min(pay_time) AS late_payment_time
FROM items LEFT JOIN payments
    ON payments.user_id = items.user_id AND payments.product_id = items.product_id AND pay_time >= order_time
WHERE items.user_id IS NOT NULL AND order_time IS NOT NULL
GROUP BY 1, 2, 3 HAVING late_payment_time IS NULL OR late_payment_time > order_time + INTERVAL 86400 SECONDS
