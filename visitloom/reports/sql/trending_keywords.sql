WITH daily AS (
    SELECT valid_date AS date, keyword, count(DISTINCT session) AS sessions FROM actions
    WHERE valid_date IS NOT NULL AND session IS NOT NULL AND keyword IS NOT NULL GROUP BY valid_date, keyword
),
compared AS (
    SELECT today.*, coalesce(sum(earlier.sessions), 0)::BIGINT AS prior_sessions,
        7 * today.sessions - prior_sessions AS surplus
    FROM daily AS today
    LEFT JOIN daily AS earlier ON earlier.keyword = today.keyword AND today.date - earlier.date BETWEEN 1 AND 7
    GROUP BY 1, 2, 3
)
SELECT date, row_number() OVER (PARTITION BY date ORDER BY surplus DESC, keyword)::INTEGER AS rank, keyword, sessions,
    prior_sessions, surplus
FROM compared WHERE surplus > 0 QUALIFY rank <= 10
