WITH days AS (
    SELECT start_time::DATE AS start_date, count(*) AS n, list_sort(list(visit_length)) AS lengths,
        list_sort(list(step_length)) AS steps
    FROM sessions WHERE start_time IS NOT NULL GROUP BY start_date
)
SELECT start_date, n AS sessions,
    lengths[(50 * n + 99) // 100] AS length_p50, lengths[(90 * n + 99) // 100] AS length_p90,
    lengths[(99 * n + 99) // 100] AS length_p99, steps[(50 * n + 99) // 100] AS steps_p50,
    steps[(90 * n + 99) // 100] AS steps_p90, steps[(99 * n + 99) // 100] AS steps_p99
FROM days
