ranges AS (
    SELECT range_name, epoch_ms(first::TIMESTAMP) AS start_ms, epoch_ms(last::TIMESTAMP) AS end_ms
    FROM (VALUES ('last_24h', '2025-04-13', '2025-04-14'),
                 ('last_7d', '2025-04-07', '2025-04-14'),
                 ('last_30d', '2025-03-15', '2025-04-14'),
                 ('custom', '2025-03-24', '2025-04-06 23:59:59.999')) AS bounds(range_name, first, last)
)
