-- uses: ranges, current_products
WITH figures AS (
    SELECT product_name, product_category, sum(view_count)::BIGINT AS views,
           sum(cart_adds)::BIGINT AS cart_adds, sum(purchases)::BIGINT AS purchases,
           sum(revenue) AS revenue
    FROM in_range
    WHERE range_name = 'last_30d'
    GROUP BY ALL
)
SELECT *, round_even(cart_adds / nullif(views, 0) * 100, 1) AS view_to_cart,
       round_even(purchases / nullif(cart_adds, 0) * 100, 1) AS cart_to_purchase,
       row_number() OVER (
           ORDER BY round(revenue, 2) DESC, product_name NULLS LAST, product_category NULLS LAST
       ) AS revenue_rank
FROM figures
