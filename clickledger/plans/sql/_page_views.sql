page_views AS (
    SELECT *, regexp_extract(page_url, '^[^?#]*') AS page,
           regexp_extract(referrer_url, '^[^?#]*') AS referrer
    FROM raw_events
    WHERE event_type = 'page_view' AND page <> ''
)
