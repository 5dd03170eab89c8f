WITH searches AS (
    SELECT session, valid_time, lower(trim(keyword, ' ')) AS term FROM timed_actions WHERE trim(keyword, ' ') != ''
),
judged AS (
    SELECT search.*, click.valid_time <= coalesce(next_search.valid_time, click.valid_time) AS clicked
    FROM searches AS search
    ASOF LEFT JOIN searches AS next_search
        ON next_search.session = search.session AND next_search.valid_time > search.valid_time
    ASOF LEFT JOIN (SELECT * FROM timed_actions WHERE click_product_id IS NOT NULL) AS click
        ON click.session = search.session AND click.valid_time > search.valid_time
)
SELECT term AS keyword, count(*) AS searches, count(*) FILTER (clicked) AS clicked_searches,
    count(DISTINCT session) AS sessions, clicked_searches / count(*) AS click_rate
FROM judged GROUP BY term
