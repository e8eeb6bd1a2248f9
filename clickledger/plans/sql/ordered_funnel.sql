-- uses: events
WITH viewed AS (
    SELECT session_id, product_id, min(event_ms) AS view_ms
    FROM events
    WHERE event_type = 'product_view' AND session_id || product_id || event_ms IS NOT NULL
    GROUP BY ALL
),
carted AS (
    SELECT session_id, product_id, min(event_ms) AS cart_ms
    FROM events JOIN viewed USING (session_id, product_id)
    WHERE event_type = 'add_to_cart' AND event_ms >= view_ms
    GROUP BY ALL
),
bought AS (
    SELECT session_id, product_id, min(event_ms) AS purchase_ms
    FROM events JOIN carted USING (session_id, product_id)
    WHERE event_type = 'purchase' AND event_ms >= cart_ms
    GROUP BY ALL
)
SELECT product_id, count(*) AS viewed, count(cart_ms) AS carted, count(purchase_ms) AS purchased,
       avg(purchase_ms - view_ms) / 1000 AS mean_seconds_to_purchase
FROM viewed
LEFT JOIN carted USING (session_id, product_id)
LEFT JOIN bought USING (session_id, product_id)
GROUP BY product_id
