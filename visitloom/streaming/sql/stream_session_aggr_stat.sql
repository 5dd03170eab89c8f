WITH counted AS (SELECT * FROM bucket_counts SEMI JOIN first_task USING (task_id) WHERE scope = 'task')
SELECT task_id, bucket AS counter, sessions FROM counted
UNION SELECT task_id, 'session_count', session_count FROM counted
