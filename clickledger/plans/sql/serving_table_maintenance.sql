-- uses: updates, served_times
SELECT topic AS serving_table, epoch_ms(time_ms)::DATE AS serving_date, count(*) AS stored_rows,
       count(*) FILTER (epoch_us(arrived_at) >= epoch_us(TIMESTAMP '2025-04-07')) AS appended_rows,
       min(time_ms) AS first_ms, max(time_ms) AS last_ms,
       coalesce(sum(CASE
           WHEN topic = 'product_analytics' THEN try_cast(body ->> 'revenue' AS DOUBLE)
           WHEN topic = 'user_sessions' THEN try_cast(body ->> 'total_spent' AS DOUBLE)
           WHEN try_cast(body ->> 'active_users' AS DOUBLE) % 1 = 0
           THEN try_cast(body ->> 'active_users' AS BIGINT) END), 0) AS measure_total
FROM served_times
WHERE time_ms IS NOT NULL
GROUP BY ALL
