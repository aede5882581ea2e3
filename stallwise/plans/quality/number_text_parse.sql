WITH cells AS (
    SELECT qty AS cell_text FROM order_lines
    UNION ALL SELECT shipped_amount FROM order_lines
    UNION ALL SELECT total FROM accruals
    UNION ALL SELECT orders_money FROM ad_stats
)
SELECT cell_text, count(*) AS cell_count, <<loose: cell_text>> AS loose_value,
       <<unsigned: cell_text>> AS unsigned_value, <<strict: cell_text>> AS strict_value,
       <<leading: cell_text>> AS leading_value, <<whole: cell_text>> AS whole_value
FROM cells GROUP BY cell_text
