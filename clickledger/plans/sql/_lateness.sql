lateness AS (
    SELECT *, date_trunc('minute', event_timestamp) AS window_start,
           max(event_ms) OVER (
               PARTITION BY source_partition ORDER BY log_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS watermark_ms,
           coalesce(epoch_ms(window_start) + 59999 <= watermark_ms, false) AS late
    FROM events
    WHERE event_timestamp IS NOT NULL
)
