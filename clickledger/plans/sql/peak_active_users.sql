-- uses: events, minutes
SELECT window_start::DATE AS event_date, count(*) AS active_minutes, max(active_users) AS peak_users,
       first(window_start ORDER BY active_users DESC, window_start) AS peak_minute,
       avg(active_users) AS mean_users
FROM minutes
WHERE window_start BETWEEN '2025-03-15' AND '2025-04-14'
GROUP BY event_date
