SELECT task_id, session_count,
    'session_count=' || session_count || string_agg('|' || bucket || '=' || sessions, '' ORDER BY position) AS counters
FROM bucket_counts WHERE scope = 'archive' GROUP BY task_id, session_count
