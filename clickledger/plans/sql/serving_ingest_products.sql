-- uses: updates
SELECT log_offset,
       coalesce(body ->> 'product_id', 'null') AS product_id,
       coalesce(body ->> 'product_name', 'null') AS product_name,
       coalesce(body ->> 'product_category', 'null') AS product_category,
       coalesce(try_cast(body ->> 'view_count' AS BIGINT), 0) AS view_count,
       coalesce(try_cast(body ->> 'cart_adds' AS BIGINT), 0) AS cart_adds,
       coalesce(try_cast(body ->> 'purchases' AS BIGINT), 0) AS purchases,
       coalesce(try_cast(body ->> 'revenue' AS DOUBLE), 0) AS revenue,
       update_time
FROM updates
WHERE topic = 'product_analytics' AND update_time IS NOT NULL
