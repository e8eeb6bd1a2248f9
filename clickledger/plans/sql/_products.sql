products AS (
    SELECT product_id, max(product_name) AS product_name, max(product_category) AS product_category,
           count(DISTINCT event_id) FILTER (event_type = 'product_view') AS view_count,
           count(DISTINCT event_id) FILTER (event_type = 'add_to_cart') AS cart_adds,
           count(DISTINCT event_id) FILTER (event_type = 'purchase') AS purchases,
           sum(spent) AS revenue, max(event_timestamp) AS update_time
    FROM events
    WHERE product_id IS NOT NULL
    GROUP BY product_id
)
