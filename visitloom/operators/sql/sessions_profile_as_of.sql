WITH snapshot AS (SELECT user_id, min(city) AS city FROM user_info GROUP BY user_id)
SELECT session_id, sessions.user_id, start_time,
    CASE WHEN change_type = 'delete' THEN 'deleted' WHEN change_type IS NOT NULL THEN 'change'
        WHEN snapshot.user_id IS NOT NULL THEN 'snapshot' ELSE 'unknown' END AS source,
    CASE source WHEN 'change' THEN edit.city WHEN 'snapshot' THEN snapshot.city END AS city
FROM sessions
LEFT JOIN snapshot ON snapshot.user_id = sessions.user_id
LEFT JOIN user_info_change AS edit
    ON edit.user_id = sessions.user_id AND changed_at <= start_time AND change_type IN ('insert', 'update', 'delete')
WHERE start_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY changed_at DESC, change_id DESC) = 1
