-- uses: events
SELECT * EXCLUDE (source_partition, arrived_at, event_ms, spent)
FROM events
QUALIFY event_id IS NULL OR log_offset = min(log_offset) OVER (PARTITION BY event_id)
