SELECT session_id, user_id, start_time, end_time, visit_length, step_length,
    (SELECT arg_max(page_id, step) FROM page_views WHERE session = session_id) AS last_page, paid
FROM sessions
