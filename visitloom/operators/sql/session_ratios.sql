SELECT * EXCLUDE (scope, task_id, date) FROM bucket_ratios WHERE scope = 'log'
