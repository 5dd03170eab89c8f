SELECT session_id, visit_length FROM sessions
