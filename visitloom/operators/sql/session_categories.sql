SELECT session_id, click_category_ids FROM sessions
