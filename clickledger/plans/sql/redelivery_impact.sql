WITH deliveries AS (
    SELECT *, event_id IS NOT NULL
              AND log_offset > min(log_offset) OVER (PARTITION BY product_id, event_id) AS repeated
    FROM raw_events
    WHERE event_type = 'purchase' AND product_id IS NOT NULL
)
SELECT product_id, count(*) AS purchase_rows, count(*) FILTER (repeated) AS repeat_rows,
       coalesce(sum(total_amount), 0) AS reported_revenue,
       coalesce(sum(total_amount) FILTER (repeated), 0) AS repeat_revenue,
       coalesce(sum(total_amount) FILTER (NOT repeated), 0) AS net_revenue
FROM deliveries
GROUP BY product_id
