WITH bursts AS (
    SELECT session AS session_id, valid_time,
        count(*) OVER (PARTITION BY session ORDER BY valid_time RANGE INTERVAL 59 SECONDS PRECEDING) AS burst
    FROM timed_actions
)
SELECT session_id, user_id, step_length, max(burst) AS peak_actions,
    first(valid_time ORDER BY burst DESC, valid_time) AS peak_time
FROM bursts JOIN sessions USING (session_id) WHERE burst >= 30 GROUP BY ALL
