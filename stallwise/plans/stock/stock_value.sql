WITH amounts AS (
    SELECT product_id,
           (shelf_qty + inbound_qty + overseas_qty) * round(<<exact: cost_rub>>, 2) AS roubles,
           <<exact: express_qty + fast_qty + slow_qty + local_qty + purchased_qty>>
               * round(<<exact: cost_rmb>>, 2) AS yuan
    FROM <<stock_by_stage>> JOIN <<product_catalog>> USING (product_id)
)
SELECT product_id, landed::DOUBLE AS landed_value, round(yuan, 2)::DOUBLE AS upstream_value,
       trunc(landed + round(yuan, 2))::BIGINT AS total_value
FROM (SELECT *, <<ratio: roubles | 11.5 | 0.01>> AS landed FROM amounts)
