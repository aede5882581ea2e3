WITH docs AS (
    SELECT coalesce(category, '') AS a, coalesce(sku, '') AS b, <<leading: money_spent>> AS spent
    FROM ad_stats WHERE ad_kind = 'order'
), cells AS (
    SELECT a, b, [coalesce(a, '汇总'), coalesce(b, ''),
                  format('{:,.2f}₽', round(sum(<<exact: spent>>), 2)::DOUBLE),
                  count(*)::VARCHAR] AS texts
    FROM docs GROUP BY GROUPING SETS ((a, b), ())
)
SELECT 1 + row_number() OVER (ORDER BY a NULLS LAST, b) AS line_no,
       array_to_string(['"' || replace(cell, '"', '""') || '"' FOR cell IN texts], ',') AS csv_line
FROM cells
UNION ALL
SELECT 1, '"","","money_spent sum","sku count"'
