-- uses: ranges, current_products
SELECT row_number() OVER (
           ORDER BY round(sum(revenue), 2) DESC, product_name NULLS LAST, product_category NULLS LAST
       )::INTEGER AS revenue_rank,
       product_name, product_category, sum(revenue) AS revenue
FROM in_range
WHERE range_name = 'last_7d'
GROUP BY product_name, product_category
QUALIFY revenue_rank <= 10
