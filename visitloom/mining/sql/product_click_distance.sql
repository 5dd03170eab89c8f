WITH RECURSIVE products AS (
    SELECT click_product_id AS product_id, count(DISTINCT session) AS sessions FROM timed_actions
    WHERE click_product_id IS NOT NULL GROUP BY ALL
),
reached (product_id, distance, via_product_id) USING KEY (product_id) AS (
    (SELECT product_id, 0, NULL::BIGINT FROM products ORDER BY sessions DESC, product_id LIMIT 1)
    UNION ALL
    SELECT target, distance + 1, min(source) FROM reached JOIN product_links ON source = product_id
    WHERE target NOT IN (SELECT product_id FROM recurring.reached) GROUP BY ALL
)
SELECT product_id, distance, via_product_id FROM products LEFT JOIN reached USING (product_id)
