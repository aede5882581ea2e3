SELECT product_id, delivery_cluster, order_day AS peak_day,
       trunc(sum(units))::BIGINT AS max_daily_sales
FROM <<lines>>
WHERE DATE '2025-08-26' - order_day BETWEEN 0 AND 27
GROUP BY product_id, delivery_cluster, order_day
ORDER BY sum(units) DESC, product_id NULLS FIRST, delivery_cluster NULLS FIRST, order_day
LIMIT 1
