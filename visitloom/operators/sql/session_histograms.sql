SELECT measure, bucket, sessions, session_count FROM bucket_counts WHERE scope = 'log'
