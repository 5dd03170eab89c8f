SELECT if(valid_date = DATE '2024-03-01', 'today', 'yesterday') AS relative_day,
    date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id,
    order_category_ids, order_product_ids, pay_category_ids, pay_product_ids
FROM actions WHERE valid_date IN (DATE '2024-03-01', DATE '2024-02-29')
