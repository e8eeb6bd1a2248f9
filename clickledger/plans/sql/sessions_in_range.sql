-- uses: ranges, current_sessions
SELECT current_sessions.*, session_end - session_start AS duration_ms
FROM current_sessions JOIN ranges ON session_start BETWEEN start_ms AND end_ms
WHERE range_name = 'last_7d'
