-- uses: events
SELECT log_offset, product_id,
       max(product_name) OVER so_far AS product_name,
       max(product_category) OVER so_far AS product_category,
       count(DISTINCT if(event_type = 'product_view', event_id, NULL)) OVER so_far AS view_count,
       count(DISTINCT if(event_type = 'add_to_cart', event_id, NULL)) OVER so_far AS cart_adds,
       count(DISTINCT if(event_type = 'purchase', event_id, NULL)) OVER so_far AS purchases,
       sum(spent) OVER so_far AS revenue, max(event_ms) OVER so_far AS update_time
FROM events
WHERE product_id IS NOT NULL
WINDOW so_far AS (PARTITION BY product_id ORDER BY log_offset)
