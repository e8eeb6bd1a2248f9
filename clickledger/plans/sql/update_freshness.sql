-- uses: updates
WITH lags AS (
    SELECT topic, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_date,
           floor(epoch_us(arrived_at) / 1000)::BIGINT - CASE topic
               WHEN 'active_users' THEN window_end
               WHEN 'product_analytics' THEN update_time
               WHEN 'user_sessions' THEN session_end END AS lag_ms
    FROM updates
)
SELECT topic, arrival_date, count(*) AS updates, count(*) FILTER (lag_ms > 30000) AS slow_updates,
       avg(lag_ms) AS mean_lag_ms, quantile_disc(lag_ms, 0.5) AS p50_lag_ms,
       quantile_disc(lag_ms, 0.95) AS p95_lag_ms, max(lag_ms) AS max_lag_ms
FROM lags
WHERE lag_ms IS NOT NULL
GROUP BY topic, arrival_date
