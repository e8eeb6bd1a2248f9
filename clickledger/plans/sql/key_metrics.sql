-- uses: ranges, current_products
SELECT range_name, start_ms, end_ms, coalesce(sum(view_count), 0)::BIGINT AS total_views,
       coalesce(sum(cart_adds), 0)::BIGINT AS total_cart_adds,
       coalesce(sum(purchases), 0)::BIGINT AS total_purchases,
       coalesce(sum(revenue), 0) AS total_revenue
FROM ranges LEFT JOIN in_range USING (range_name, start_ms, end_ms)
GROUP BY ALL
