WITH flows AS (
    SELECT task_id, start_date, end_date, [try_cast(page AS BIGINT) FOR page IN page_flow] AS pages FROM valid_tasks
    WHERE list_bool_and([regexp_full_match(page, '\d{1,18}') FOR page IN page_flow])
),
steps AS (SELECT task_id, pages, unnest(range(1, len(pages) + 1))::INTEGER AS position FROM flows),
paths AS (
    SELECT task_id, list(page_id ORDER BY step) AS path
    FROM flows JOIN page_views ON valid_date BETWEEN start_date AND end_date GROUP BY task_id, session
),
counted AS (
    SELECT task_id, position, pages[position] AS page_id,
        coalesce(sum(len([i FOR i IN range(1, len(path) + 1) IF path[i:i + position - 1] = pages[:position]])), 0)
            ::BIGINT AS reached
    FROM steps LEFT JOIN paths USING (task_id) GROUP BY 1, 2, 3
)
SELECT *, reached / nullif(lag(reached) OVER (PARTITION BY task_id ORDER BY position), 0) AS conversion FROM counted
