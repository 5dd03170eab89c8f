SELECT * FROM user_info WHERE user_id IS NOT NULL
