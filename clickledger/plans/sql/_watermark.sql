final_watermark AS (
    SELECT max(event_timestamp) - INTERVAL 5 SECOND FROM events
)
