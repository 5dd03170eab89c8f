SELECT session_id, user_id, page_id, action_time AS raw_time, valid_date AS date, valid_time AS action_time,
    strftime(valid_time, '%Y-%m-%d %H:%M:%S') AS time_text
FROM actions
