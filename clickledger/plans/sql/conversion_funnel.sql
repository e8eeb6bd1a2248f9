-- uses: ranges, current_products
WITH stages AS (
    SELECT unnest([1, 2, 3]) AS stage_number, unnest(['views', 'cart_adds', 'purchases']) AS stage,
           unnest([sum(view_count), sum(cart_adds), sum(purchases)]) AS total
    FROM in_range
    WHERE range_name = 'last_30d'
)
SELECT stage_number, stage, coalesce(total, 0)::BIGINT AS stage_count,
       100 * total / nullif(lag(total) OVER in_order, 0) AS pct_of_previous,
       100 * total / nullif(first(total) OVER in_order, 0) AS pct_of_first
FROM stages
WINDOW in_order AS (ORDER BY stage_number)
