WITH starts AS (SELECT date_trunc('hour', start_time) AS hour_start, start_time FROM sessions WHERE start_time NOTNULL),
instants AS (SELECT hour_start, start_time AS instant FROM starts UNION SELECT hour_start, hour_start FROM starts),
levels AS (
    SELECT hour_start, instant, count(*) AS open_sessions
    FROM instants JOIN sessions ON instant BETWEEN start_time AND end_time GROUP BY ALL
)
SELECT hour_start, started, max(open_sessions) AS peak, first(instant ORDER BY open_sessions DESC, instant) AS peak_time
FROM levels JOIN (SELECT hour_start, count(*) AS started FROM starts GROUP BY ALL) USING (hour_start) GROUP BY ALL
