WITH successions AS (
    SELECT session, lag(keyword) OVER in_order AS from_keyword, keyword AS to_keyword,
        date_diff('second', lag(valid_time) OVER in_order, valid_time) AS pause
    FROM timed_actions WHERE keyword IS NOT NULL WINDOW in_order AS (PARTITION BY session ORDER BY valid_time, keyword)
)
SELECT from_keyword, to_keyword, count(DISTINCT session) AS sessions, count(*) AS occurrences,
    contains(to_keyword, from_keyword) AS narrows
FROM successions WHERE from_keyword != to_keyword AND pause <= 300
GROUP BY from_keyword, to_keyword HAVING count(DISTINCT session) >= 2
