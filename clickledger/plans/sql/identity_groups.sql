WITH RECURSIVE members AS (
    SELECT DISTINCT user_id, nullif(session_id, '') AS session_id FROM raw_events WHERE user_id <> ''
),
links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other
    FROM members AS a JOIN members AS b USING (session_id)
),
connected(user_id, peer) AS (
    SELECT user_id, user_id FROM members
    UNION
    SELECT user_id, other FROM connected JOIN links ON one = peer
)
SELECT user_id, min(peer) AS group_id, count(*) AS group_size
FROM connected
GROUP BY user_id
