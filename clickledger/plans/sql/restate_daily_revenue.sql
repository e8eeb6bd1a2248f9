-- uses: events
WITH sales AS (
    SELECT *, event_timestamp::DATE AS event_date, arrived_at::DATE > event_date AS late
    FROM events
    WHERE event_type = 'purchase' AND event_timestamp IS NOT NULL
)
SELECT event_date, coalesce(sum(total_amount) FILTER (NOT late), 0) AS first_revenue,
       coalesce(sum(total_amount), 0) AS final_revenue, count(*) AS purchase_rows,
       count(*) FILTER (late) AS late_rows,
       count(DISTINCT arrived_at::DATE) FILTER (late) AS restatements
FROM sales
GROUP BY event_date
