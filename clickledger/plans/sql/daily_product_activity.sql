WITH closing AS (
    SELECT * REPLACE (coalesce(revenue, 0) AS revenue),
           make_timestamp(update_time * 1000)::DATE AS activity_date
    FROM product_versions
    WHERE update_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, activity_date ORDER BY log_offset DESC) = 1
)
SELECT product_id, activity_date, view_count - lag(view_count, 1, 0) OVER by_day AS views,
       cart_adds - lag(cart_adds, 1, 0) OVER by_day AS cart_adds,
       purchases - lag(purchases, 1, 0) OVER by_day AS purchases,
       round(revenue - lag(revenue, 1, 0) OVER by_day, 2) AS revenue
FROM closing
WINDOW by_day AS (PARTITION BY product_id ORDER BY activity_date)
