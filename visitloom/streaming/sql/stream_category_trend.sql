WITH windowed AS (
    SELECT time_bucket(INTERVAL 15 MINUTES, valid_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
        click_category_id AS category_id
    FROM actions WHERE valid_time IS NOT NULL AND click_category_id IS NOT NULL
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, category_id)::INTEGER AS rank,
    category_id, count(*) AS click_count
FROM windowed GROUP BY window_start, category_id QUALIFY rank <= 3
