minutes AS (
    SELECT date_trunc('minute', event_timestamp) AS window_start,
           window_start + INTERVAL 1 MINUTE AS window_end,
           count(DISTINCT user_id) AS active_users
    FROM events
    WHERE event_timestamp IS NOT NULL
    GROUP BY ALL
)
