-- uses: updates, served_times
WITH last AS (
    SELECT DISTINCT ON (topic, message_key) * FROM served_times ORDER BY log_offset DESC
), served AS (
    SELECT DISTINCT ON (topic, message_key) * FROM served_times
    WHERE time_ms IS NOT NULL
    ORDER BY log_offset DESC
)
SELECT topic, message_key,
       CASE WHEN last.payload IS NULL THEN 'deleted_but_served'
            WHEN served.log_offset IS NULL THEN 'missing' ELSE 'outdated' END AS problem,
       last.log_offset AS last_offset, served.log_offset AS served_offset,
       served.time_ms AS served_ms
FROM last LEFT JOIN served USING (topic, message_key)
WHERE last.time_ms IS NULL AND (last.payload IS NOT NULL OR served.log_offset IS NOT NULL)
