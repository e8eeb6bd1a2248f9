-- uses: ranges, current_products
WITH contents AS (
    SELECT * EXCLUDE (log_offset), min(log_offset) AS first_offset, max(log_offset) AS log_offset
    FROM product_versions
    GROUP BY ALL
), newest AS (
    SELECT * FROM contents
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY view_count + cart_adds + purchases DESC, update_time DESC NULLS LAST,
                 first_offset DESC) = 1
)
SELECT product_id, shown.log_offset AS current_offset, newest.log_offset AS newest_offset,
       newest.view_count - shown.view_count AS missing_views,
       newest.cart_adds - shown.cart_adds AS missing_cart_adds,
       newest.purchases - shown.purchases AS missing_purchases,
       coalesce(newest.revenue, 0) - coalesce(shown.revenue, 0) AS missing_revenue
FROM current_products AS shown JOIN newest USING (product_id)
WHERE shown.log_offset <> newest.log_offset
