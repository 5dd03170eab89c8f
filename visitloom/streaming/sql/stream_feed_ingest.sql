SELECT CASE WHEN outcome = 'loaded' THEN date END AS date,
    CASE WHEN outcome != 'loaded' THEN 'rejected' WHEN action_time IS NULL THEN 'untimed'
        WHEN received_at > action_time + INTERVAL 3600 SECONDS THEN 'late' ELSE 'on_time' END AS outcome,
    count(*) AS messages, count(DISTINCT session_id) FILTER (messages.outcome = 'loaded') AS sessions
FROM messages GROUP BY 1, 2
