SELECT topic, message_key, log_offset, payload, count(*) OVER by_key AS versions
FROM (SELECT DISTINCT * FROM result_messages)
WINDOW by_key AS (PARTITION BY topic, message_key)
QUALIFY log_offset = max(log_offset) OVER by_key AND payload IS NOT NULL
