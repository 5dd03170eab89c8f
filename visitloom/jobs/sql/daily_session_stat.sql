SELECT * EXCLUDE (scope, task_id) FROM bucket_ratios WHERE scope = 'day'
