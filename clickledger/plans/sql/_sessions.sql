session_users AS (
    SELECT session_id, user_id,
           min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
           count(*) FILTER (event_type = 'page_view') AS page_views,
           count(*) FILTER (event_type = 'product_view') AS product_views,
           count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
           count(*) FILTER (event_type = 'purchase') AS purchases,
           sum(spent) AS total_spent, count(*) AS event_rows,
           row_number() OVER (
               PARTITION BY session_id
               ORDER BY max(event_timestamp) DESC NULLS LAST, user_id DESC NULLS LAST) = 1 AS kept
    FROM events
    WHERE session_id IS NOT NULL
    GROUP BY session_id, user_id
)
