WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY task_id) AS users FROM (SELECT DISTINCT task_id, user_id FROM selections)
)
SELECT a.task_id AS task_a, b.task_id AS task_b, a.users AS users_a, b.users AS users_b, count(*) AS shared_users,
    shared_users / (users_a + users_b - shared_users) AS jaccard
FROM audiences AS a JOIN audiences AS b ON a.user_id = b.user_id AND a.task_id < b.task_id GROUP BY 1, 2, 3, 4
