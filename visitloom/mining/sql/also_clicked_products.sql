WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS sessions
    FROM (SELECT DISTINCT session, click_product_id AS product FROM actions WHERE session NOTNULL AND product NOTNULL)
)
SELECT a.product AS product_id,
    row_number() OVER (PARTITION BY a.product ORDER BY count(*) DESC, b.product)::INTEGER AS rank,
    b.product AS other_product_id, count(*) AS shared_sessions, count(*) / sqrt(a.sessions * b.sessions) AS cosine
FROM members AS a JOIN members AS b ON a.session = b.session AND a.product != b.product
GROUP BY a.product, b.product, a.sessions, b.sessions HAVING count(*) >= 2 QUALIFY rank <= 5
