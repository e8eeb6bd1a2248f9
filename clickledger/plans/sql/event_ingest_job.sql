-- uses: decoded
SELECT log_offset,
       CASE WHEN body IS NULL THEN 'unparseable'
            WHEN event_timestamp IS NULL THEN 'untimed'
            WHEN event_id || user_id || session_id || device_type || os || browser || location
                 || CASE event_type
                        WHEN 'page_view' THEN page_url
                        WHEN 'product_view' THEN product
                        WHEN 'add_to_cart' THEN product || quantity
                        WHEN 'purchase' THEN product || quantity || total_amount || order_id
                    END IS NULL THEN 'invalid'
            ELSE 'accepted' END AS outcome,
       event_timestamp::DATE AS event_date
FROM objects
LEFT JOIN (
    SELECT *, product_id || product_name || product_category || price AS product FROM decoded
) USING (log_offset)
