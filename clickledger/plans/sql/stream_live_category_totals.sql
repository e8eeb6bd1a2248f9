-- uses: ranges, current_products
SELECT product_category, count(*) AS products, sum(view_count)::BIGINT AS views,
       sum(cart_adds)::BIGINT AS cart_adds, sum(purchases)::BIGINT AS purchases,
       round(coalesce(sum(revenue), 0), 2) AS revenue
FROM current_products
GROUP BY product_category
