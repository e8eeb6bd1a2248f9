fields AS (
    SELECT log_offset, event_type, unnest(
               ['event_id', 'event_timestamp', 'event_type', 'user_id', 'session_id', 'device_type',
                'os', 'browser', 'location']
               || if(event_type = 'page_view', ['page_url'], [])
               || if(event_type IN ('product_view', 'add_to_cart', 'purchase'),
                     ['product_id', 'product_name', 'product_category', 'price'], [])
               || if(event_type IN ('add_to_cart', 'purchase'), ['quantity'], [])
               || if(event_type = 'purchase', ['total_amount', 'order_id'], [])) AS field_name,
           to_json(raw_events) AS event
    FROM raw_events
),
violations AS (
    SELECT log_offset, field_name, 'missing' AS problem, event_type
    FROM fields WHERE (event ->> field_name) IS NULL
    UNION ALL
    SELECT log_offset, 'event_type', 'unknown_type', event_type
    FROM raw_events WHERE event_type NOT IN ('page_view', 'product_view', 'add_to_cart', 'purchase')
)
