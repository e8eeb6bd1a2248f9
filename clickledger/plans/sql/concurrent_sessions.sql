-- uses: current_sessions
WITH spans AS (
    SELECT date_trunc('minute', make_timestamp(session_start * 1000)) AS first_minute,
           date_trunc('minute', make_timestamp(session_end * 1000)) AS last_minute
    FROM current_sessions
    WHERE session_start <= session_end
)
SELECT window_start, count(*) FILTER (first_minute = window_start) AS started,
       count(*) FILTER (last_minute = window_start) AS ended, count(*) AS open_sessions
FROM (SELECT first_minute AS window_start FROM spans UNION SELECT last_minute FROM spans)
JOIN spans ON window_start BETWEEN first_minute AND last_minute
GROUP BY window_start
