WITH cells AS (
    SELECT (2 - grouping(product) - grouping(region))::INT AS depth,
           coalesce(product, '') AS product_id, coalesce(region, '') AS delivery_cluster,
           round(sum(<<exact: number>>), 2)::DOUBLE AS amount
    FROM (
        SELECT coalesce(product_id, '') AS product, coalesce(delivery_cluster, '') AS region,
               <<leading: shipped_amount>> AS number
        FROM order_lines
    )
    GROUP BY ROLLUP (product, region)
), valued AS (
    SELECT *, max(amount) FILTER (depth = 1) OVER (PARTITION BY product_id) AS subtotal FROM cells
)
SELECT row_number() OVER (
           ORDER BY depth = 0, subtotal DESC, product_id, depth DESC, amount DESC, delivery_cluster
       ) AS row_position,
       * EXCLUDE (subtotal)
FROM valued
