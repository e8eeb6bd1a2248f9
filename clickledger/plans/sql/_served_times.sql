served_times AS (
    SELECT *, CASE topic WHEN 'product_analytics' THEN update_time
                         WHEN 'user_sessions' THEN session_start ELSE window_start END AS time_ms
    FROM updates
    WHERE topic IN ('product_analytics', 'user_sessions', 'active_users')
)
