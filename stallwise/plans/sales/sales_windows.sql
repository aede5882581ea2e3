SELECT product_id, target_day, sum_7, sum_14, sum_28, sum_60, sum_90
FROM <<sums: product_id | 2025-08-26 | 2025-08-26>>
