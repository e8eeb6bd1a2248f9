-- uses: events, watermark
SELECT log_offset, user_id, product_id, event_timestamp AS added_at, quantity
FROM events AS cart
WHERE event_type = 'add_to_cart' AND user_id IS NOT NULL AND product_id IS NOT NULL
  AND event_timestamp + INTERVAL 30 MINUTE < (FROM final_watermark)
  AND NOT EXISTS (
      SELECT 1 FROM events AS sale
      WHERE sale.event_type = 'purchase' AND sale.user_id = cart.user_id
        AND sale.product_id = cart.product_id AND sale.event_ms - cart.event_ms BETWEEN 0 AND 1800000)
