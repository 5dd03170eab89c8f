WITH RECURSIVE neighbours AS (
    SELECT source, target, sum(weight) AS weight
    FROM (SELECT * FROM product_links UNION ALL SELECT target, source, weight FROM product_links) GROUP BY ALL
),
products AS (SELECT DISTINCT click_product_id AS product_id FROM timed_actions WHERE click_product_id IS NOT NULL),
voters AS MATERIALIZED (
    SELECT * FROM neighbours
    UNION ALL
    SELECT product_id, product_id, coalesce(max(weight), 1) FROM products LEFT JOIN neighbours ON source = product_id
    GROUP BY product_id
),
labelled (iteration, product_id, label) AS (
    SELECT 0, product_id, product_id FROM products
    UNION ALL
    SELECT iteration + 1, target, label FROM labelled JOIN voters ON source = product_id WHERE iteration < 10
    GROUP BY iteration, target, label
    QUALIFY row_number() OVER (PARTITION BY target ORDER BY sum(weight) DESC, label) = 1
)
SELECT product_id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size
FROM labelled WHERE iteration = 10
