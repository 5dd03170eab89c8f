SELECT DISTINCT session AS session_id, product_id, order_time, pay_time,
    date_diff('second', order_time, pay_time) AS wait_seconds
FROM (SELECT session, valid_time AS order_time, unnest(ordered_products) AS product_id FROM timed_actions)
JOIN (SELECT session, valid_time AS pay_time, unnest(paid_products) AS product_id FROM timed_actions)
    USING (session, product_id)
WHERE wait_seconds BETWEEN 0 AND 1800
