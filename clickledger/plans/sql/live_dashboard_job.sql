-- uses: ranges, current_products
WITH members AS (
    SELECT range_name, panel,
           CASE WHEN panel = 'products' THEN product_name END AS product_name,
           CASE WHEN panel IN ('products', 'categories') THEN product_category END AS product_category,
           CASE WHEN panel = 'trend' THEN update_time // 60000 * 60000 END AS time_bucket,
           view_count, cart_adds, purchases, revenue, 1 AS records
    FROM in_range, unnest(['totals', 'products', 'categories', 'trend']) AS panels(panel)
    UNION ALL
    SELECT range_name, 'totals', NULL, NULL, NULL, 0, 0, 0, 0, 0 FROM ranges
), sums AS (
    SELECT range_name, panel, product_name, product_category, time_bucket,
           sum(view_count)::BIGINT AS views, sum(cart_adds)::BIGINT AS cart_adds,
           sum(purchases)::BIGINT AS purchases, sum(revenue) AS revenue,
           sum(records)::BIGINT AS record_count
    FROM members
    GROUP BY ALL
), ranked AS (
    SELECT *, max(revenue) FILTER (panel = 'totals') OVER (PARTITION BY range_name) AS total_revenue,
           row_number() OVER (
               PARTITION BY range_name, panel
               ORDER BY round(revenue, 2) DESC, product_name NULLS LAST, product_category NULLS LAST
           ) AS place
    FROM sums
)
SELECT * EXCLUDE (place),
       CASE WHEN panel = 'products' THEN round_even(cart_adds / nullif(views, 0) * 100, 1)
       END AS view_to_cart,
       CASE WHEN panel = 'products' THEN round_even(purchases / nullif(cart_adds, 0) * 100, 1)
       END AS cart_to_purchase,
       CASE WHEN panel = 'products' THEN place <= 10 END AS top_ten,
       CASE WHEN panel = 'categories' THEN 100 * revenue / nullif(total_revenue, 0) END AS share_pct,
       CASE WHEN panel IN ('products', 'categories') THEN place END AS revenue_rank
FROM ranked
