SELECT task_id, date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id,
    order_category_ids, order_product_ids, pay_category_ids, pay_product_ids
FROM first_task JOIN actions ON valid_date BETWEEN start_date AND end_date
SEMI JOIN selections USING (task_id, session_id)
