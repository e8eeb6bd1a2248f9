-- uses: ranges, current_products
SELECT update_time // 60000 * 60000 AS time_bucket, make_timestamp(time_bucket * 1000) AS bucket_time,
       sum(revenue) AS revenue, count(*) AS record_count, sum(sum(revenue)) OVER () AS total_revenue
FROM in_range
WHERE range_name = 'last_30d'
GROUP BY time_bucket
