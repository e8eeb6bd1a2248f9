-- uses: events
WITH priced AS (
    SELECT *, price IS DISTINCT FROM
              lag(price) OVER (PARTITION BY product_id ORDER BY event_timestamp, log_offset) AS changed
    FROM events
    WHERE product_id IS NOT NULL AND price IS NOT NULL AND event_timestamp IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (changed)
              OVER (PARTITION BY product_id ORDER BY event_timestamp, log_offset) AS period_number
    FROM priced
)
SELECT product_id, period_number, price, min(event_timestamp) AS valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY period_number) AS valid_to,
       count(*) FILTER (event_type = 'product_view') AS views,
       count(*) FILTER (event_type = 'purchase') AS purchases
FROM numbered
GROUP BY product_id, period_number, price
