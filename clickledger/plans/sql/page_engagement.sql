-- uses: page_views
WITH places AS (
    SELECT log_offset, lag(page) OVER in_order IS NULL AS is_entry,
           lead(page) OVER in_order IS NULL AS is_exit
    FROM page_views
    WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
    WINDOW in_order AS (PARTITION BY session_id ORDER BY event_timestamp, log_offset)
)
SELECT page, count(*) AS views, count(DISTINCT user_id) AS users, avg(time_spent) AS mean_seconds,
       median(time_spent) AS median_seconds, count(*) FILTER (is_entry) AS entries,
       count(*) FILTER (is_exit) AS exits
FROM page_views LEFT JOIN places USING (log_offset)
GROUP BY page
