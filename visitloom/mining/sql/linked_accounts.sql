WITH RECURSIVE members AS (SELECT DISTINCT session, user_id FROM actions WHERE user_id IS NOT NULL),
links AS MATERIALIZED (
    SELECT DISTINCT a.user_id AS source, b.user_id AS target FROM members AS a JOIN members AS b USING (session)
),
reachable (user_id, other) AS (
    SELECT user_id, user_id FROM members UNION SELECT user_id, target FROM reachable JOIN links ON source = other
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY user_id
