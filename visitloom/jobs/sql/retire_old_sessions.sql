WITH units AS (
    SELECT max(valid_date) AS last_date, count(*) AS steps, 1 AS is_session,
        date_diff('second', min(valid_time), max(valid_time)) AS seconds
    FROM actions WHERE session IS NOT NULL GROUP BY session
    UNION ALL SELECT valid_date, 1, 0, 0 FROM actions WHERE session IS NULL
)
SELECT last_date,
    CASE WHEN last_date < DATE '2024-03-04' THEN if(is_session = 1, 'archived', 'dropped') ELSE 'kept' END AS outcome,
    sum(steps)::BIGINT AS actions, sum(is_session)::BIGINT AS sessions,
    coalesce(sum(seconds), 0)::BIGINT AS visit_seconds
FROM units GROUP BY ALL
