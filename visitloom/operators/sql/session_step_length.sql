SELECT session_id, step_length FROM sessions
