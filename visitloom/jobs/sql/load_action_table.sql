SELECT valid_date AS date,
    CASE WHEN valid_date IS NULL THEN 'bad_date' WHEN session IS NULL THEN 'no_session' ELSE 'loaded' END AS outcome,
    count(*) AS row_count, count(valid_time) AS timed_rows, count(DISTINCT session) AS sessions,
    max(valid_time) AS last_time, sum(len(ordered_products))::BIGINT AS ordered_items,
    sum(len(paid_products))::BIGINT AS paid_items
FROM actions GROUP BY valid_date, outcome
