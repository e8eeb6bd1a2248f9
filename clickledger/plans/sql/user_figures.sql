SELECT user_id, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (event_type = 'product_view') AS views,
       count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(total_amount) FILTER (event_type = 'purchase'), 0) AS total_spent
FROM raw_events
WHERE user_id IS NOT NULL
GROUP BY user_id
