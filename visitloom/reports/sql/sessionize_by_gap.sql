WITH paused AS (
    SELECT *, date_diff('second', lag(valid_time) OVER (PARTITION BY user_id ORDER BY valid_time), valid_time) AS pause
    FROM actions WHERE user_id IS NOT NULL AND valid_time IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (pause IS NULL OR pause > 1800) OVER (PARTITION BY user_id ORDER BY valid_time) AS visit_no
    FROM paused
)
SELECT user_id, visit_no, min(valid_time) AS start_time, max(valid_time) AS end_time, count(*) AS step_length,
    count(DISTINCT session) AS logged_sessions
FROM numbered GROUP BY user_id, visit_no
