WITH paths AS (
    SELECT session, page_id AS page_1, lead(page_id, 1) OVER ahead AS page_2, lead(page_id, 2) OVER ahead AS page_3
    FROM page_views WINDOW ahead AS (PARTITION BY session ORDER BY step)
),
totals AS (
    SELECT page_1, page_2, page_3, count(DISTINCT session) AS sessions, count(*) AS occurrences
    FROM paths WHERE page_3 IS NOT NULL GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY sessions DESC, occurrences DESC, page_1, page_2, page_3)::INTEGER AS rank, *
FROM totals QUALIFY rank <= 100
