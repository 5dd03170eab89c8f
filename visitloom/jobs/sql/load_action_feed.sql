SELECT * EXCLUDE (received_at) FROM messages
