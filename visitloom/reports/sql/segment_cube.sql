SELECT grouping(sex, age_band, city)::INTEGER AS rolled_up, sex, age_band, city, count(*) AS sessions,
    count(DISTINCT user_id) AS users, avg(visit_length) AS mean_visit_length, avg(step_length) AS mean_step_length,
    count(*) FILTER (paid) AS paying_sessions
FROM sessions JOIN (SELECT *, CASE WHEN age >= 0 THEN age // 10 * 10 END AS age_band FROM user_info) USING (user_id)
GROUP BY CUBE (sex, age_band, city) HAVING count(*) > 0
