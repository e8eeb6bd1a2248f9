-- uses: events
WITH favorites AS (
    SELECT user_id, product_category AS favorite_category
    FROM events
    WHERE event_type = 'purchase' AND product_category IS NOT NULL
    GROUP BY user_id, product_category
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, product_category) = 1
)
SELECT user_id, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
       count(DISTINCT event_timestamp::DATE) AS active_days, count(DISTINCT session_id) AS sessions,
       count(DISTINCT order_id) FILTER (event_type = 'purchase') AS order_count,
       coalesce(sum(spent), 0) AS total_spent, favorite_category
FROM events LEFT JOIN favorites USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY ALL
