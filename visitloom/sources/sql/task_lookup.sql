SELECT * FROM analysis_task SEMI JOIN first_task USING (task_id)
