update_objects AS (
    SELECT DISTINCT log_offset, topic, arrived_at, message_key, payload,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body
    FROM result_messages
),
update_times AS (
    SELECT *, body ->> 'update_time' AS update_time, body ->> 'session_start' AS session_start,
           body ->> 'session_end' AS session_end, body ->> 'window_start' AS window_start,
           body ->> 'window_end' AS window_end
    FROM update_objects
),
updates AS (
    SELECT log_offset, topic, arrived_at, message_key, payload, body,
           epoch_ms(try_cast(left(regexp_extract(
               COLUMNS('.*_(time|start|end)$'), '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?$'
           ), 23) AS TIMESTAMP)) AS "\0"
    FROM update_times
)
