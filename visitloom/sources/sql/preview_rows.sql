SELECT * FROM user_visit_action ORDER BY ALL NULLS LAST LIMIT 20
