-- uses: events
WITH activity AS (
    SELECT user_id, event_type, date_trunc('week', event_timestamp)::DATE AS week,
           min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM events
    WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
),
cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM activity GROUP BY cohort_week
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_offset, cohort_size,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
       active_users / cohort_size AS retention
FROM activity JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week_offset, cohort_size
