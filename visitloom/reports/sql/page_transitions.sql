WITH moves AS (
    SELECT session, NULL AS from_page, page_id AS to_page FROM page_views WHERE step = 1
    UNION ALL SELECT session, page_id, lead(page_id) OVER (PARTITION BY session ORDER BY step) FROM page_views
)
SELECT from_page, to_page, count(*) AS moves, count(DISTINCT session) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS probability
FROM moves GROUP BY from_page, to_page
