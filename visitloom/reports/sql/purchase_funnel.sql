WITH searches AS (SELECT session, min(valid_time) AS searched_at FROM timed_actions WHERE keyword NOTNULL GROUP BY ALL),
clicks AS (
    SELECT session, min(valid_time) AS clicked_at FROM timed_actions JOIN searches USING (session)
    WHERE click_product_id IS NOT NULL AND valid_time >= searched_at GROUP BY ALL
),
placed AS (
    SELECT session, min(valid_time) AS ordered_at FROM timed_actions JOIN clicks USING (session)
    WHERE len(ordered_products) > 0 AND valid_time >= clicked_at GROUP BY ALL
),
payments AS (
    SELECT session, min(valid_time) AS paid_at FROM timed_actions JOIN placed USING (session)
    WHERE len(paid_products) > 0 AND valid_time >= ordered_at GROUP BY ALL
)
SELECT start_date, count(*) AS sessions, count(searched_at) AS searched, count(clicked_at) AS clicked,
    count(ordered_at) AS ordered, count(paid_at) AS paid, paid / nullif(searched, 0) AS conversion
FROM (SELECT session, min(valid_time)::DATE AS start_date FROM timed_actions GROUP BY session)
LEFT JOIN searches USING (session) LEFT JOIN clicks USING (session)
LEFT JOIN placed USING (session) LEFT JOIN payments USING (session)
GROUP BY start_date
