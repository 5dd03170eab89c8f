WITH totals AS (
    SELECT count(*) AS total_rows,
        count(*) FILTER (valid_date IS NULL) AS bad_date,
        count(*) FILTER (valid_time IS NULL) AS bad_time,
        count(*) FILTER (valid_date != valid_time::DATE) AS date_mismatch,
        count(*) FILTER (session IS NULL) AS no_session,
        count(*) FILTER (user_id IS NULL) AS no_user,
        count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM user_info WHERE user_id NOTNULL)) AS unknown_user,
        count(*) FILTER (list_bool_or([NOT regexp_full_match(ids, '|\d{1,18}(,\d{1,18})*')
            FOR ids IN [order_category_ids, order_product_ids, pay_category_ids, pay_product_ids]])) AS bad_list,
        count(*) FILTER (len([payload FOR payload IN [keyword, concat(click_category_id, click_product_id),
            concat(order_category_ids, order_product_ids), concat(pay_category_ids, pay_product_ids)]
            IF payload != '']) > 1) AS mixed_payload,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_visit_action)) AS repeat
    FROM actions
)
SELECT rule, failing_rows, total_rows
FROM (UNPIVOT totals ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME rule VALUE failing_rows)
