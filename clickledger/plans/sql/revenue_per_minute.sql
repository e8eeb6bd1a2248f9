-- uses: events
SELECT date_trunc('minute', event_timestamp) AS window_start, count(DISTINCT event_id) AS purchases,
       coalesce(sum(total_amount), 0) AS revenue,
       sum(revenue) OVER (ORDER BY window_start) AS running_revenue
FROM events
WHERE event_type = 'purchase' AND event_timestamp IS NOT NULL
GROUP BY window_start
