-- uses: events
SELECT event_id, event_timestamp, event_type, user_id, session_id, device_type, os, browser, location
FROM events
