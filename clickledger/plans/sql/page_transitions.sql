-- uses: page_views
WITH steps AS (
    SELECT page,
           lead(page) OVER (PARTITION BY session_id ORDER BY event_timestamp, log_offset) AS next_page
    FROM page_views
    WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT page,
       row_number() OVER (PARTITION BY page ORDER BY count(*) DESC, next_page)::INTEGER AS next_rank,
       next_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY page) AS share
FROM steps
WHERE page <> next_page
GROUP BY page, next_page
QUALIFY next_rank <= 5
