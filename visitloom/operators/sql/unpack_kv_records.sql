SELECT * EXCLUDE (packed) FROM archived_sessions
