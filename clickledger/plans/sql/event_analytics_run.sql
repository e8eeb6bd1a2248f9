-- uses: decoded, minutes, watermark, products, sessions
SELECT 'active_users' AS result_table, count(*) AS row_count,
       coalesce(sum(active_users), 0)::DOUBLE AS total
FROM minutes WHERE window_end <= (FROM final_watermark)
UNION ALL
SELECT 'product_analytics', count(*), coalesce(sum(revenue), 0) FROM products
UNION ALL
SELECT 'user_sessions', count(*), coalesce(sum(total_spent), 0) FROM session_users WHERE kept
