WITH amounts AS (
    SELECT sku::VARCHAR AS product_id, unnest(['shelf', 'inbound']) AS place,
           unnest([free_to_sell_amount, promised_amount]) AS qty
    FROM warehouse_stock
    UNION ALL
    SELECT <<barcode_product: fnsku>>,
           CASE WHEN stage = 'head_haul' THEN 'by ' || channel ELSE 'at ' || stage END,
           <<plain: qty>>
    FROM stage_stock
)
SELECT product_id,
       coalesce(sum(qty) FILTER (place = 'shelf'), 0)::BIGINT AS shelf_qty,
       coalesce(sum(qty) FILTER (place = 'inbound'), 0)::BIGINT AS inbound_qty,
       coalesce(sum(trunc(qty)) FILTER (place = 'at overseas'), 0)::BIGINT AS overseas_qty,
       coalesce(sum(trunc(qty)) FILTER (place = 'by 7日达'), 0)::BIGINT AS express_qty,
       coalesce(sum(trunc(qty)) FILTER (place = 'by 普快'), 0)::BIGINT AS fast_qty,
       coalesce(sum(trunc(qty)) FILTER (place = 'by 普慢'), 0)::BIGINT AS slow_qty,
       coalesce(sum(qty) FILTER (place = 'at local'), 0) AS local_qty,
       coalesce(sum(qty) FILTER (place = 'at purchased'), 0) AS purchased_qty
FROM <<product_catalog>> LEFT JOIN amounts USING (product_id)
GROUP BY ALL
