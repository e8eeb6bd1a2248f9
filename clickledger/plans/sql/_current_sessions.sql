current_sessions AS (
    SELECT * EXCLUDE (log_offset) FROM session_versions
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY log_offset DESC) = 1
)
