-- uses: events
SELECT coalesce(seen.product_id, listed.product_id) AS product_id,
       CASE WHEN seen.product_id IS NULL THEN 'unseen'
            WHEN listed.product_id IS NULL THEN 'unlisted' ELSE 'matched' END AS coverage,
       listed.product_name, listed.product_category, count(log_offset) AS event_rows,
       coalesce(sum(spent), 0) AS revenue,
       count(*) FILTER (seen.product_name <> listed.product_name
                        OR seen.product_category <> listed.product_category) AS differing_rows
FROM (SELECT * FROM events WHERE product_id IS NOT NULL) AS seen
FULL JOIN product_catalog AS listed ON seen.product_id = listed.product_id
GROUP BY ALL
