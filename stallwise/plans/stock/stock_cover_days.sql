SELECT product_id, daily_sales, shelf_days, inbound_days, overseas_days, express_days, fast_days,
       slow_days, local_days, purchased_days
FROM <<cover: 2025-08-26 | 2025-08-26>>
