SELECT * FROM <<sums: product_id | 2025-05-19 | 2025-09-14>>
