SELECT nullif(date, '') AS date, user_id, session AS session_id, page_id, nullif(action_time, '') AS action_time,
    keyword AS search_keyword, click_category_id, click_product_id,
    nullif(array_to_string(ordered_categories, ','), '') AS order_category_ids,
    nullif(array_to_string(ordered_products, ','), '') AS order_product_ids,
    nullif(array_to_string(paid_categories, ','), '') AS pay_category_ids,
    nullif(array_to_string(paid_products, ','), '') AS pay_product_ids
FROM actions
