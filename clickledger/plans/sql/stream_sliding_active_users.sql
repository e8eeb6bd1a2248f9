-- uses: events, watermark
WITH memberships AS (
    SELECT user_id, date_trunc('minute', event_timestamp) - to_minutes(unnest(range(5))) AS window_start
    FROM events
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       count(DISTINCT user_id) AS active_users
FROM memberships
WHERE window_end <= (FROM final_watermark)
GROUP BY window_start
