events AS (
    SELECT * REPLACE (
               make_timestamp(epoch_us(event_timestamp)) AS event_timestamp,
               make_timestamp(epoch_us(arrived_at)) AS arrived_at),
           floor(epoch_us(event_timestamp) / 1000)::BIGINT AS event_ms,
           CASE WHEN event_type = 'purchase' THEN total_amount ELSE 0 END AS spent
    FROM raw_events
)
