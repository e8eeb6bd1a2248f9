-- uses: updates
SELECT log_offset,
       coalesce(body ->> 'session_id', 'null') AS session_id,
       coalesce(body ->> 'user_id', 'null') AS user_id,
       session_start, coalesce(session_end, 0) AS session_end,
       coalesce(try_cast(body ->> 'page_views' AS BIGINT), 0) AS page_views,
       coalesce(try_cast(body ->> 'product_views' AS BIGINT), 0) AS product_views,
       coalesce(try_cast(body ->> 'cart_adds' AS BIGINT), 0) AS cart_adds,
       coalesce(try_cast(body ->> 'purchases' AS BIGINT), 0) AS purchases,
       coalesce(try_cast(body ->> 'total_spent' AS DOUBLE), 0) AS total_spent
FROM updates
WHERE topic = 'user_sessions' AND session_start IS NOT NULL
