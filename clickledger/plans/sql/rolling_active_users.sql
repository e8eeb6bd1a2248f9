-- uses: events
WITH user_days AS (
    SELECT user_id, event_timestamp::DATE AS day,
           min(event_timestamp::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM events
    WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT event_date, count(DISTINCT user_id) FILTER (day = event_date) AS users_1d,
       count(DISTINCT user_id) FILTER (day > event_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d,
       count(DISTINCT user_id) FILTER (first_day = event_date) AS new_users
FROM (SELECT DISTINCT day AS event_date FROM user_days)
JOIN user_days ON day BETWEEN event_date - 29 AND event_date
GROUP BY event_date
