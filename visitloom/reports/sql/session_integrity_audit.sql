WITH facts AS (
    SELECT session, min(user_id) AS user_id, count(DISTINCT user_id) AS users, count(DISTINCT valid_date) AS dates,
        count(valid_time) AS times
    FROM actions WHERE session IS NOT NULL GROUP BY session
),
profiled AS (SELECT *, (SELECT count(*) FROM user_info WHERE user_id = facts.user_id) AS profile_rows FROM facts)
SELECT session AS session_id, user_id, users, dates, profile_rows,
    concat_ws(',', if(users = 0, 'no_user', NULL), if(users > 1, 'many_users', NULL),
        if(users > 0 AND profile_rows = 0, 'no_profile', NULL), if(profile_rows > 1, 'many_profiles', NULL),
        if(dates = 0, 'no_date', NULL), if(dates > 1, 'many_dates', NULL), if(times = 0, 'no_time', NULL)) AS problems
FROM profiled WHERE problems != ''
