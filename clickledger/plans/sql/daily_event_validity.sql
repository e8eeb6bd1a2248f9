-- uses: events, violations
SELECT arrived_at::DATE AS arrival_date, event_type, count(*) AS event_rows,
       count(*) FILTER (log_offset IN (SELECT log_offset FROM violations)) AS invalid_rows,
       avg((log_offset IN (SELECT log_offset FROM violations))::INTEGER) AS invalid_share
FROM events
GROUP BY arrival_date, event_type
