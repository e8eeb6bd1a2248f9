SELECT session_id,
       make_timestamp(epoch_us(min(event_timestamp) FILTER (event_type = 'add_to_cart')))
           AS decided_at,
       coalesce(epoch_us(max(event_timestamp) FILTER (event_type = 'purchase'))
                >= epoch_us(decided_at), false) AS bought
FROM raw_events
WHERE session_id IS NOT NULL
GROUP BY session_id
HAVING decided_at >= '2025-04-07'
