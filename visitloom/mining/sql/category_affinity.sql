WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS sessions
    FROM (SELECT DISTINCT session, click_category_id AS category FROM actions)
    WHERE session IS NOT NULL AND category IS NOT NULL
)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS shared_sessions, a.sessions AS sessions_a,
    b.sessions AS sessions_b,
    count(*) * (SELECT count(DISTINCT session) FROM members) / (sessions_a * sessions_b) AS lift
FROM members AS a JOIN members AS b ON a.session = b.session AND a.category < b.category
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 5
