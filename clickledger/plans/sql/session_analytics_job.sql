-- uses: decoded, sessions
SELECT * EXCLUDE (event_rows, kept) FROM session_users WHERE kept
