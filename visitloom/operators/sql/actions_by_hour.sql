SELECT strftime(valid_time, '%Y-%m-%d_%H') AS date_hour, count(*) AS actions, count(DISTINCT session) AS sessions
FROM actions GROUP BY date_hour
