SELECT * FROM profiled_sessions WHERE session_id IN (SELECT session FROM actions WHERE click_category_id IN (0, 1, 12))
