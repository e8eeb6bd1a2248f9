-- uses: ranges
WITH stored AS (
    SELECT *, update_time // 60000 * 60000 AS time_bucket
    FROM ranges LEFT JOIN product_versions ON update_time BETWEEN start_ms AND end_ms
    WHERE range_name <> 'custom'
)
SELECT range_name,
       CASE grouping(product_name, product_category, time_bucket)
           WHEN 7 THEN 'totals' WHEN 1 THEN 'products' WHEN 6 THEN 'trend' ELSE 'categories'
       END AS panel,
       product_name, product_category, time_bucket,
       coalesce(sum(view_count), 0)::BIGINT AS views,
       coalesce(sum(cart_adds), 0)::BIGINT AS cart_adds,
       coalesce(sum(purchases), 0)::BIGINT AS purchases,
       coalesce(sum(revenue), 0) AS revenue, count(log_offset) AS record_count
FROM stored
GROUP BY range_name,
         GROUPING SETS ((), (product_name, product_category), (time_bucket), (product_category))
HAVING record_count > 0 OR panel = 'totals'
