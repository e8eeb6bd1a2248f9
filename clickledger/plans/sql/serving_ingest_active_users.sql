-- uses: updates
SELECT log_offset, window_start, coalesce(window_end, 0) AS window_end,
       coalesce(try_cast(body ->> 'active_users' AS BIGINT), 0) AS active_users
FROM updates
WHERE topic = 'active_users' AND window_start IS NOT NULL
