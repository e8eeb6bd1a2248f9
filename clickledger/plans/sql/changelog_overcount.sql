SELECT product_id, count(*) AS stored_rows, sum(view_count)::BIGINT AS summed_views,
       arg_max(view_count, log_offset) AS current_views, coalesce(sum(revenue), 0) AS summed_revenue,
       arg_max(coalesce(revenue, 0), log_offset) AS current_revenue,
       summed_revenue / nullif(current_revenue, 0) AS revenue_factor
FROM product_versions
GROUP BY product_id
