-- uses: events, lateness
WITH user_minutes AS (
    SELECT delay_seconds, user_id, count(log_offset) AS all_rows,
           count(*) FILTER (
               epoch_ms(window_start) + 59999 <= watermark_ms + 5000 - 1000 * delay_seconds) AS dropped
    FROM unnest([0, 5, 30, 60, 300, 3600, 86400]) AS delays(delay_seconds)
    LEFT JOIN lateness ON true
    GROUP BY delay_seconds, window_start, user_id
)
SELECT delay_seconds, sum(dropped)::BIGINT AS late_rows,
       late_rows / nullif(sum(all_rows), 0) AS late_row_share,
       count(user_id) FILTER (dropped = all_rows) AS lost_users,
       lost_users / nullif(count(user_id), 0) AS lost_user_share
FROM user_minutes
GROUP BY delay_seconds
