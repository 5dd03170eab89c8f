WITH mentions AS (
    SELECT *, unnest(list_distinct([click_category_id] || ordered_categories || paid_categories)) AS category_id
    FROM first_task JOIN actions ON valid_date BETWEEN start_date AND end_date
    SEMI JOIN selections USING (task_id, session_id)
),
totals AS (
    SELECT category_id, count(*) FILTER (click_category_id = category_id) AS click_count,
        count(*) FILTER (list_contains(ordered_categories, category_id)) AS order_count,
        count(*) FILTER (list_contains(paid_categories, category_id)) AS pay_count
    FROM mentions GROUP BY category_id
)
SELECT row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)::INTEGER AS rank, *
FROM totals QUALIFY rank <= 10
