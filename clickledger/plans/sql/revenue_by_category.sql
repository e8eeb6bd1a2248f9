-- uses: ranges, current_products
SELECT product_category, sum(revenue) AS revenue, sum(purchases)::BIGINT AS purchases,
       sum(sum(revenue)) OVER () AS total_revenue,
       100 * sum(revenue) / nullif(total_revenue, 0) AS share_pct,
       row_number() OVER (
           ORDER BY round(sum(revenue), 2) DESC, product_category NULLS LAST)::INTEGER AS revenue_rank
FROM in_range
WHERE range_name = 'last_30d'
GROUP BY product_category
