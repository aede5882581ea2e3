WITH sold AS (
    SELECT order_day AS report_day, product_id, sum(<<whole: qty>>) AS shipped
    FROM <<lines>> WHERE live GROUP BY ALL
), split AS (
    SELECT report_day, product_id, coalesce(shipped, 0)::BIGINT AS total_qty, template_qty,
           search_qty, total_qty - template_qty - search_qty AS organic_qty
    FROM <<product_days>> LEFT JOIN sold USING (report_day, product_id)
)
SELECT *, <<ratio: 100 * organic_qty | total_qty | 0.01>>::DOUBLE AS organic_share,
       <<ratio: 100 * template_qty | total_qty | 0.01>>::DOUBLE AS template_share,
       <<ratio: 100 * search_qty | total_qty | 0.01>>::DOUBLE AS search_share
FROM split
