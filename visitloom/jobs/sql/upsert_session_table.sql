SELECT session AS session_id, min(user_id) AS user_id, min(valid_date) AS first_date, max(valid_date) AS last_date,
    min(valid_time) AS start_time, max(valid_time) AS end_time,
    date_diff('second', start_time, end_time) AS visit_length, count(*) AS step_length,
    count(DISTINCT keyword) AS keyword_count, count(DISTINCT click_category_id) AS category_count
FROM actions WHERE session IS NOT NULL AND valid_date IS NOT NULL GROUP BY session
