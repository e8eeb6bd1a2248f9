objects AS (
    SELECT log_offset, arrived_at,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body
    FROM event_messages
),
decoded AS (
    SELECT log_offset,
           body ->> 'event_id' AS event_id,
           CASE WHEN regexp_full_match(body ->> 'event_timestamp', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
                THEN try_cast(left(body ->> 'event_timestamp', 23) AS TIMESTAMP) END AS event_timestamp,
           body ->> 'event_type' AS event_type,
           body ->> 'user_id' AS user_id,
           body ->> 'session_id' AS session_id,
           body ->> 'device_type' AS device_type,
           body ->> 'os' AS os,
           body ->> 'browser' AS browser,
           body ->> 'location' AS location,
           body ->> 'page_url' AS page_url,
           body ->> 'referrer_url' AS referrer_url,
           try_cast(body ->> 'time_spent' AS DOUBLE) AS time_spent,
           body ->> 'product_id' AS product_id,
           body ->> 'product_name' AS product_name,
           body ->> 'product_category' AS product_category,
           try_cast(body ->> 'price' AS DOUBLE) AS price,
           CASE WHEN try_cast(body ->> 'quantity' AS DOUBLE) % 1 = 0
                THEN try_cast(body ->> 'quantity' AS INTEGER) END AS quantity,
           try_cast(body ->> 'total_amount' AS DOUBLE) AS total_amount,
           body ->> 'order_id' AS order_id
    FROM objects
    WHERE body IS NOT NULL
),
events AS (
    SELECT *, CASE WHEN event_type = 'purchase' THEN total_amount ELSE 0 END AS spent
    FROM decoded
    WHERE event_timestamp IS NOT NULL
)
