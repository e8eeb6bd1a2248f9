-- uses: events, lateness
SELECT window_start, count(DISTINCT user_id) AS all_users,
       count(DISTINCT user_id) FILTER (NOT late) AS on_time_users,
       count(*) FILTER (late) AS late_rows
FROM lateness
GROUP BY window_start
