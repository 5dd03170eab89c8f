SELECT * EXCLUDE (paid) FROM sessions
