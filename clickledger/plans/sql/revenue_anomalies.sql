-- uses: events
WITH hours AS (
    SELECT hour_start, round(coalesce(sum(spent), 0), 2) AS revenue
    FROM range(TIMESTAMP '2025-03-08', TIMESTAMP '2025-04-14', INTERVAL 1 HOUR) AS grid(hour_start)
    LEFT JOIN events ON date_trunc('hour', event_timestamp) = hour_start
    GROUP BY hour_start
)
SELECT this.hour_start, this.revenue, avg(past.revenue) AS baseline_mean,
       if(count(DISTINCT past.revenue) = 1, 0, stddev_samp(past.revenue)) AS baseline_sd,
       (this.revenue - baseline_mean) / nullif(baseline_sd, 0) AS z_score,
       coalesce(abs(z_score) > 3, false) AS is_anomaly
FROM hours AS this
JOIN hours AS past ON hour(past.hour_start) = hour(this.hour_start)
                  AND this.hour_start::DATE - past.hour_start::DATE BETWEEN 1 AND 7
WHERE this.hour_start >= '2025-03-15'
GROUP BY this.hour_start, this.revenue
