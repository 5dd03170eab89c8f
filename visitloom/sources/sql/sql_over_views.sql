SELECT city, count(*) AS actions, count(DISTINCT session) AS sessions, count(DISTINCT user_id) AS users
FROM actions JOIN user_info USING (user_id)
WHERE valid_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-15' AND sex = 'female'
GROUP BY city
