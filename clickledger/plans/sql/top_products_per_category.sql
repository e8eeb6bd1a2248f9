-- uses: events
WITH sales AS (
    SELECT event_timestamp::DATE AS event_date, product_id, coalesce(sum(total_amount), 0) AS revenue
    FROM events
    WHERE event_type = 'purchase' AND product_id IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT event_date, product_category,
       row_number() OVER (
           PARTITION BY event_date, product_category ORDER BY round(revenue, 2) DESC, product_id
       )::INTEGER AS revenue_rank,
       product_id, product_name, revenue
FROM sales LEFT JOIN product_catalog USING (product_id)
QUALIFY revenue_rank <= 10
