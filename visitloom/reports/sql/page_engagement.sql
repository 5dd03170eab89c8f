WITH dwells AS (
    SELECT *, date_diff('second', valid_time, lead(valid_time) OVER (PARTITION BY session ORDER BY step)) AS dwell
    FROM page_views
)
SELECT page_id, count(*) AS views, count(*) FILTER (step = 1) AS entries, count(*) FILTER (dwell IS NULL) AS exits,
    count(*) FILTER (step = 1 AND dwell IS NULL) AS bounces, bounces / nullif(entries, 0) AS bounce_rate,
    avg(dwell) AS mean_dwell, median(dwell) AS median_dwell
FROM dwells GROUP BY page_id
