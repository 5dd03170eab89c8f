WITH weeks AS (
    SELECT user_id, date_trunc('week', valid_date)::DATE AS week, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM actions WHERE user_id IS NOT NULL AND valid_date IS NOT NULL
),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM weeks GROUP BY cohort_week)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_offset, cohort_users,
    count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM weeks JOIN cohorts USING (cohort_week) GROUP BY 1, 2, 3
