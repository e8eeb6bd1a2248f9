SELECT log_offset, order_id, product_id, total_amount,
       round_even(price * quantity, 2) AS expected_amount
FROM raw_events
WHERE event_type = 'purchase' AND isfinite(price) AND isfinite(total_amount)
  AND abs(total_amount - expected_amount) >= 0.005
