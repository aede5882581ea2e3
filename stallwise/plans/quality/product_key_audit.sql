WITH ids AS (
    SELECT 'order_lines' AS source_table, product_id AS id FROM order_lines
    UNION ALL SELECT 'accruals', sku FROM accruals
    UNION ALL SELECT 'ad_stats', sku FROM ad_stats
    UNION ALL SELECT 'warehouse_stock', sku::VARCHAR FROM warehouse_stock
    UNION ALL SELECT 'stage_stock', <<barcode_product: fnsku>> FROM stage_stock
), known AS (
    SELECT product_id, <<clean_id: product_id>> AS product_key FROM <<product_catalog>>
), judged AS (
    SELECT *, CASE WHEN NOT <<filled: id>> THEN 'blank'
                   WHEN id IN (SELECT product_id FROM known) THEN 'exact'
                   WHEN cleaned IN (SELECT product_key FROM known) THEN 'cleaned'
                   ELSE 'unknown' END AS verdict
    FROM (SELECT *, <<clean_id: id>> AS cleaned FROM ids)
)
SELECT source_table, count(*) FILTER (verdict = 'blank') AS blank_rows,
       count(*) FILTER (verdict = 'exact') AS exact_rows,
       count(*) FILTER (verdict = 'cleaned') AS cleaned_rows,
       count(*) FILTER (verdict = 'unknown') AS unknown_rows,
       count(DISTINCT cleaned) FILTER (verdict = 'unknown') AS unknown_ids
FROM judged GROUP BY ALL
