-- uses: events, lateness
SELECT log_offset, source_partition, event_id, window_start,
       make_timestamp(watermark_ms * 1000) AS watermark_time, watermark_ms - event_ms AS behind_ms
FROM lateness
WHERE late
