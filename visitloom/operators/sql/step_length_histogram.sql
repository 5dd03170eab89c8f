SELECT bucket, sessions FROM bucket_counts WHERE scope = 'log' AND measure = 'step_length'
