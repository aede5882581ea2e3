SELECT s.* EXCLUDE (max_daily_sales), p.daily_sales, p.max_daily_sales
FROM <<sums: seller_code, product_id | 2025-08-28 | 2025-09-03>> AS s
JOIN <<speed: product_id | 2025-08-28 | 2025-09-03>> AS p
  ON s.target_day = p.target_day AND s.product_id IS NOT DISTINCT FROM p.product_id
