SELECT session_id,
    concat('sessionid=' || session_id || '|', 'searchKeywords=' || search_keywords || '|',
        'clickCategoryIds=' || click_category_ids || '|', 'visitLength=' || visit_length || '|',
        'stepLength=' || step_length || '|', 'age=' || age || '|', 'professional=' || professional || '|',
        'city=' || city || '|', 'sex=' || sex || '|') AS packed
FROM sessions JOIN user_info USING (user_id)
