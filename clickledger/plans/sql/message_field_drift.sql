-- uses: decoded
WITH entries AS (
    SELECT make_timestamp(epoch_us(arrived_at))::DATE AS arrival_date, entry.key AS field_name,
           CASE WHEN entry.type = 'VARCHAR' THEN 'string'
                WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(entry.type) END AS json_kind
    FROM objects, json_each(body) AS entry
    QUALIFY row_number() OVER (PARTITION BY log_offset, entry.key ORDER BY entry.id DESC) = 1
)
SELECT arrival_date, field_name, json_kind, count(*) AS messages,
       field_name IN (
           SELECT column_name FROM (DESCRIBE raw_events)
           WHERE column_name NOT IN ('log_offset', 'source_partition', 'arrived_at')) AS declared
FROM entries
GROUP BY arrival_date, field_name, json_kind
