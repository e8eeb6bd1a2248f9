WITH earners AS (
    SELECT product_id, round(sum(total_amount), 2) AS revenue
    FROM raw_events
    WHERE event_type = 'purchase' AND product_id IS NOT NULL
    GROUP BY product_id
    HAVING revenue > 0
)
SELECT *, row_number() OVER ranked AS revenue_rank, sum(revenue) OVER ranked AS running_revenue,
       running_revenue / sum(revenue) OVER () AS running_share
FROM earners
WINDOW ranked AS (ORDER BY revenue DESC, product_id)
