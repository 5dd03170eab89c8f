WITH used AS (SELECT * FROM actions WHERE user_id IS NOT NULL AND valid_date IS NOT NULL),
streaks AS (
    SELECT user_id, count(DISTINCT valid_date) AS days
    FROM (SELECT *, valid_date - dense_rank() OVER (PARTITION BY user_id ORDER BY valid_date)::INTEGER AS run FROM used)
    GROUP BY user_id, run
),
favourites AS (
    SELECT user_id, click_category_id AS category FROM used WHERE click_category_id IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category) = 1
)
SELECT user_id, count(DISTINCT session) AS sessions, count(DISTINCT valid_date) AS active_days,
    (SELECT max(days) FROM streaks WHERE streaks.user_id = used.user_id) AS longest_streak,
    (SELECT max(valid_date) FROM used) - max(valid_date) AS days_idle,
    count(*) FILTER (len(paid_products) > 0) AS payments, any_value(category) AS favourite_category
FROM used LEFT JOIN favourites USING (user_id) GROUP BY used.user_id
