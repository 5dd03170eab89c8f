SELECT * FROM selections SEMI JOIN first_task USING (task_id)
