WITH contents AS (
    SELECT session_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM raw_events
    WHERE event_type = 'purchase' AND session_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY session_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT session_id) FROM contents) / (a.baskets * b.baskets) AS lift
FROM contents AS a JOIN contents AS b ON a.session_id = b.session_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 2
