-- uses: events
WITH touches AS (
    SELECT user_id, event_ms, log_offset,
           translate(regexp_extract(referrer_url, '://([^/:?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM events
    WHERE event_type = 'page_view' AND host NOT IN ('', 'shop.example')
),
credited AS (
    SELECT sale.user_id, total_amount, host
    FROM events AS sale
    LEFT JOIN touches ON touches.user_id = sale.user_id
                     AND sale.event_ms - touches.event_ms BETWEEN 0 AND 7 * 86400000
    WHERE event_type = 'purchase'
    QUALIFY row_number() OVER (
        PARTITION BY sale.log_offset ORDER BY touches.event_ms DESC, touches.log_offset DESC) = 1
)
SELECT host AS referrer_host, count(*) AS purchase_rows, count(DISTINCT user_id) AS buyers,
       coalesce(sum(total_amount), 0) AS revenue
FROM credited
GROUP BY host
