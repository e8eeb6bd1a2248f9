-- uses: events
SELECT coalesce(nullif(concat_ws(',',
           if(grouping(device_type) = 0, 'device_type', NULL), if(grouping(os) = 0, 'os', NULL),
           if(grouping(browser) = 0, 'browser', NULL), if(grouping(location) = 0, 'location', NULL)
       ), ''), 'all') AS grouped_by,
       device_type, os, browser, location, count(DISTINCT user_id) AS users,
       count(DISTINCT event_id) FILTER (event_type = 'product_view') AS views,
       count(DISTINCT event_id) FILTER (event_type = 'add_to_cart') AS cart_adds,
       count(DISTINCT event_id) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(spent), 0) AS revenue
FROM events
GROUP BY GROUPING SETS (CUBE (device_type, os, browser), (location))
HAVING count(*) > 0
