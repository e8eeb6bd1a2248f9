-- uses: events
WITH sessions AS (
    SELECT min(event_timestamp)::DATE AS start_date, max(event_ms) - min(event_ms) AS duration,
           bool_or(event_type = 'purchase') AS bought, sum(spent) AS spent
    FROM events
    WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY session_id
)
SELECT start_date, count(*) AS sessions, count(*) FILTER (duration = 0) AS bounces,
       count(*) FILTER (bought) AS buying_sessions, coalesce(sum(spent), 0) AS total_spent,
       list(duration ORDER BY duration)[(count(*) + 1) // 2] AS median_ms,
       list(duration ORDER BY duration)[(9 * count(*) + 9) // 10] AS p90_ms
FROM sessions
GROUP BY start_date
