SELECT * EXCLUDE (scope, date) FROM bucket_ratios WHERE scope = 'task'
