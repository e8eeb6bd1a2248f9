-- uses: events
WITH lines AS (
    SELECT * FROM events
    WHERE event_type = 'purchase' AND order_id IS NOT NULL AND event_timestamp IS NOT NULL
    QUALIFY event_id IS NULL OR log_offset = min(log_offset) OVER (PARTITION BY event_id)
),
checkouts AS (
    SELECT min(event_timestamp)::DATE AS order_date, count(*) AS line_count,
           coalesce(sum(quantity), 0) AS units, coalesce(sum(total_amount), 0) AS amount
    FROM lines
    GROUP BY order_id
)
SELECT order_date, count(*) AS order_count, sum(line_count)::BIGINT AS line_count,
       sum(units)::BIGINT AS units, sum(amount) AS revenue, avg(amount) AS mean_order_value,
       max(amount) AS max_order_value
FROM checkouts
GROUP BY order_date
