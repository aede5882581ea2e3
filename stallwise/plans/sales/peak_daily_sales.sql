SELECT product_id, trunc(max(units))::BIGINT AS max_daily_sales
FROM (SELECT product_id, order_day, sum(units) AS units FROM <<lines>> GROUP BY ALL)
WHERE DATE '2025-08-26' - order_day BETWEEN 0 AND 27
GROUP BY ALL
