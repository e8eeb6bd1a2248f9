-- uses: decoded, products
SELECT product_name, product_category, sum(view_count)::BIGINT AS views,
       sum(cart_adds)::BIGINT AS cart_adds, sum(purchases)::BIGINT AS purchases,
       coalesce(sum(revenue), 0) AS revenue
FROM products
WHERE update_time BETWEEN '2025-03-15' AND '2025-04-14'
GROUP BY ALL
