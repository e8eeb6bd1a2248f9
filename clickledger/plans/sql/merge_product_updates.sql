-- uses: updates
WITH changes AS (
    SELECT *, if(json_valid(message_key), message_key, NULL) ->> 'product_id' AS product_id
    FROM updates
    WHERE topic = 'product_analytics' AND product_id IS NOT NULL
      AND (payload IS NULL OR body IS NOT NULL)
),
stored AS (
    SELECT product_id, log_offset AS stored_offset FROM changes
    WHERE arrived_at < TIMESTAMPTZ '2025-04-07 00:00:00+00'
    QUALIFY log_offset = max(log_offset) OVER (PARTITION BY product_id) AND body IS NOT NULL
),
merged AS (
    SELECT * FROM changes QUALIFY log_offset = max(log_offset) OVER (PARTITION BY product_id)
)
SELECT product_id,
       CASE WHEN stored_offset IS NULL THEN 'inserted' WHEN body IS NULL THEN 'deleted'
            WHEN stored_offset = log_offset THEN 'unchanged' ELSE 'updated' END AS outcome,
       log_offset,
       try_cast(body ->> 'view_count' AS BIGINT) AS view_count,
       try_cast(body ->> 'cart_adds' AS BIGINT) AS cart_adds,
       try_cast(body ->> 'purchases' AS BIGINT) AS purchases,
       try_cast(body ->> 'revenue' AS DOUBLE) AS revenue
FROM merged LEFT JOIN stored USING (product_id)
WHERE body IS NOT NULL OR stored_offset IS NOT NULL
