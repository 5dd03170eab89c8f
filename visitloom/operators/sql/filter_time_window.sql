SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id,
    order_category_ids, order_product_ids, pay_category_ids, pay_product_ids
FROM actions WHERE valid_time > TIMESTAMP '2024-03-08 09:30:00' AND valid_time < TIMESTAMP '2024-03-10 10:00:00'
