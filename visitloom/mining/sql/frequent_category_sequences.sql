WITH RECURSIVE clicks AS MATERIALIZED (
    SELECT DISTINCT session, click_category_id AS category, valid_time FROM timed_actions WHERE category IS NOT NULL
),
needed AS MATERIALIZED (SELECT greatest(5, count(DISTINCT session) / 200) FROM clicks),
held (session, categories, completed_at) AS (
    SELECT session, [category], min(valid_time) FROM clicks GROUP BY session, category
    UNION ALL
    SELECT held.session, categories || [category], min(valid_time)
    FROM held JOIN clicks ON clicks.session = held.session AND valid_time > completed_at WHERE len(categories) < 4
    GROUP BY held.session, categories, category
    QUALIFY count(*) OVER (PARTITION BY categories, category) >= (FROM needed)
)
SELECT array_to_string(categories, ',') AS categories, len(categories)::INTEGER AS length, count(*) AS sessions
FROM held WHERE len(categories) > 1 GROUP BY held.categories
