WITH early AS (
    SELECT * FROM order_lines WHERE loaded_at < TIMESTAMP '2025-08-15'
), runs AS (
    SELECT *, 1 AS run_no FROM (WITH order_lines AS (FROM early) FROM <<daily_product_summary>>)
    UNION ALL
    SELECT *, 2 FROM <<daily_product_summary>>
)
SELECT md5(concat(order_day, '|', product_id)) AS dedup_md5, order_day, product_id, qty_sum, run_no
FROM runs
QUALIFY row_number() OVER (PARTITION BY dedup_md5 ORDER BY run_no, product_id NULLS FIRST) = 1
