SELECT product_id, top_windows, daily_sales FROM <<speed: product_id | 2025-08-26 | 2025-08-26>>
