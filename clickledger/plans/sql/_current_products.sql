current_products AS (
    SELECT * FROM product_versions
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY log_offset DESC) = 1
),
in_range AS (
    SELECT * REPLACE (coalesce(revenue, 0) AS revenue)
    FROM current_products JOIN ranges ON update_time BETWEEN start_ms AND end_ms
)
