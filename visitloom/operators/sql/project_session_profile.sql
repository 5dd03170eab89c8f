SELECT session_id, search_keywords, click_category_ids, age, professional, city, sex
FROM sessions JOIN user_info USING (user_id)
