SELECT sku, coalesce(cluster_name, 'unmatched') AS cluster_name, count(*) AS stock_rows,
       coalesce(sum(free_to_sell_amount), 0)::BIGINT AS shelf_qty,
       coalesce(sum(promised_amount), 0)::BIGINT AS inbound_qty
FROM warehouse_stock AS s
LEFT JOIN <<warehouse_cluster_map>> ON warehouse_key =
    replace(upper(trim(regexp_replace(s.warehouse_name, '[\s\x{A0}]+', ' ', 'g'))), 'Ё', 'Е')
GROUP BY 1, 2
