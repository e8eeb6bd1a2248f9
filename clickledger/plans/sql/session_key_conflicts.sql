-- uses: events, sessions
SELECT session_id, count(*) AS user_groups, max(user_id) FILTER (kept) AS kept_user_id,
       max(event_rows) FILTER (kept) AS kept_rows,
       (sum(event_rows) FILTER (NOT kept))::BIGINT AS hidden_rows,
       coalesce(sum(total_spent) FILTER (NOT kept), 0) AS hidden_spent
FROM session_users
GROUP BY session_id
HAVING user_groups > 1
