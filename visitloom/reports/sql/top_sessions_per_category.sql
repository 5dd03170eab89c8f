SELECT click_category_id AS category_id,
    row_number() OVER (PARTITION BY click_category_id ORDER BY count(*) DESC, session)::INTEGER AS rank,
    session AS session_id, count(*) AS click_count,
    sum(count(*)) OVER (PARTITION BY click_category_id)::BIGINT AS category_clicks
FROM actions WHERE session IS NOT NULL AND click_category_id IS NOT NULL
GROUP BY click_category_id, session QUALIFY rank <= 10
