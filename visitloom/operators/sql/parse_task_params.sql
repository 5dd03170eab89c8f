SELECT task_id, start_date IS NOT NULL AS valid, start_date, end_date, start_age, end_age,
    array_to_string(professionals, ',') AS professionals, array_to_string(cities, ',') AS cities,
    array_to_string(sexes, ',') AS sex, array_to_string(keywords, ',') AS keywords,
    array_to_string(category_ids, ',') AS category_ids, array_to_string(page_flow, ',') AS target_page_flow
FROM analysis_task LEFT JOIN valid_tasks USING (task_id)
