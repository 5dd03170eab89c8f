WITH late AS (SELECT date, session_id, user_id, action_time FROM messages WHERE outcome = 'loaded'),
logged AS (SELECT valid_date AS date, session AS session_id, user_id, valid_time AS action_time FROM actions),
editions AS (
    SELECT true AS is_first, * FROM logged
    UNION ALL SELECT false, * FROM logged
    UNION ALL SELECT false, * FROM late
),
day_sessions AS (
    SELECT is_first, date, min(user_id) AS user_id,
        date_diff('second', min(action_time), max(action_time)) AS seconds, count(*) AS steps
    FROM editions WHERE session_id IS NOT NULL GROUP BY is_first, date, session_id
),
counters AS (
    SELECT bucket AS counter, measure, low, high FROM buckets UNION ALL SELECT 'session_count', 'step_length', 1, 1e18
),
counted AS (
    SELECT date, counter, count(*) FILTER (is_first) AS at_first, count(*) FILTER (NOT is_first) AS at_last
    FROM day_sessions JOIN user_info USING (user_id)
    JOIN counters ON if(measure = 'visit_length', seconds, steps) BETWEEN low AND high
    GROUP BY ALL
)
SELECT date, counter, CASE WHEN date IN (SELECT date FROM logged) THEN coalesce(at_first, 0) END AS published,
    coalesce(at_last, 0) AS restated
FROM (SELECT DISTINCT date, counter FROM late, counters) LEFT JOIN counted USING (date, counter)
