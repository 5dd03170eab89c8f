WITH user_days AS (
    SELECT DISTINCT user_id, valid_date AS active_on, min(valid_date) OVER (PARTITION BY user_id) AS first_day
    FROM actions WHERE user_id IS NOT NULL AND valid_date IS NOT NULL
)
SELECT date, count(*) FILTER (active_on = date) AS daily_users,
    count(DISTINCT user_id) FILTER (date - active_on < 7) AS weekly_users, count(DISTINCT user_id) AS monthly_users,
    count(*) FILTER (first_day = date) AS new_users
FROM (SELECT DISTINCT active_on AS date FROM user_days) JOIN user_days ON active_on BETWEEN date - 27 AND date
GROUP BY date
