SELECT (3 - grouping(region) - grouping(product) - grouping(state))::INT AS depth,
       coalesce(region, '') AS delivery_cluster, coalesce(product, '') AS product_id,
       coalesce(state, '') AS status, count(*) AS line_count, sum(amount) AS amount_sum,
       avg(amount) AS amount_avg, min(amount) AS amount_min, max(amount) AS amount_max
FROM (
    SELECT coalesce(delivery_cluster, '') AS region, coalesce(product_id, '') AS product,
           coalesce(status, '') AS state, <<leading: shipped_amount>> AS amount
    FROM order_lines
)
GROUP BY ROLLUP (region, product, state)
