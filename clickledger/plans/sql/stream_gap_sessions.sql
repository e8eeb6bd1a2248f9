-- uses: events, watermark
WITH pauses AS (
    SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms) AS pause_ms
    FROM events
    WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause_ms > 1800000) OVER (PARTITION BY user_id ORDER BY event_ms) AS visit
    FROM pauses
)
SELECT user_id, min(event_timestamp) AS visit_start, max(event_timestamp) AS visit_end,
       count(*) AS event_rows, count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(spent), 0) AS total_spent
FROM numbered
GROUP BY user_id, visit
HAVING visit_end + INTERVAL 30 MINUTE <= (FROM final_watermark)
