WITH selected AS (SELECT hours_day AS order_day, day_hours FROM <<delivery_hours_daily>>)
SELECT order_day, product_id, qty, amount::DOUBLE AS amount, fee::DOUBLE AS fee, avg_price, avg_fee
FROM <<costs: selected>>
