WITH baskets AS MATERIALIZED (
    SELECT row_number() OVER () AS basket, count(*) OVER () AS total, list_distinct(ordered_products) AS items
    FROM actions WHERE len(ordered_products) > 0
),
members AS (
    SELECT *, count(*) OVER (PARTITION BY item) / total AS share
    FROM (SELECT basket, total, unnest(items) AS item FROM baskets)
    QUALIFY count(*) OVER (PARTITION BY item) >= greatest(3, total / 2000)
),
pairs AS (
    SELECT a.basket, a.total, [a.item, b.item] AS items, a.share * b.share AS chance
    FROM members AS a JOIN members AS b ON a.basket = b.basket AND a.item < b.item
),
triples AS (
    SELECT pairs.basket, pairs.total, items || [item], chance * share
    FROM pairs JOIN members ON members.basket = pairs.basket AND item > items[2]
)
SELECT array_to_string(items, ',') AS products, len(items)::INTEGER AS size, count(*) AS baskets,
    count(*) / total / chance AS lift
FROM (FROM pairs UNION ALL FROM triples) GROUP BY items, total, chance HAVING count(*) >= greatest(3, total / 2000)
