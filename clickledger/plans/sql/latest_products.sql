-- uses: ranges, current_products
SELECT * EXCLUDE (log_offset), log_offset FROM current_products
