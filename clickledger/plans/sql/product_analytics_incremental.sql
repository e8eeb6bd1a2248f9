-- uses: events, products
WITH outcomes AS (
    SELECT product_id,
           CASE WHEN min(arrived_at) >= '2025-04-07' THEN 'inserted'
                WHEN max(arrived_at) < '2025-04-07' THEN 'unchanged' ELSE 'updated' END AS outcome
    FROM events
    GROUP BY product_id
)
SELECT product_id, outcome, view_count, cart_adds, purchases, revenue, update_time
FROM products JOIN outcomes USING (product_id)
