-- uses: events
SELECT date_trunc('hour', event_timestamp) AS hour_start, product_catalog.product_category,
       count(*) AS purchase_rows, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(total_amount), 0) AS revenue
FROM events LEFT JOIN product_catalog USING (product_id)
WHERE event_type = 'purchase' AND event_timestamp IS NOT NULL
GROUP BY ALL
