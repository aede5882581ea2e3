SELECT order_day, product_id, count(*) AS line_count,
       sum(CASE WHEN regexp_full_match(digits, '-?\d+') THEN try_cast(digits AS BIGINT)
                ELSE 0 END)::BIGINT AS qty_sum,
       sum(<<exact: unit_price>>)::DOUBLE AS price_sum, avg(unit_price) AS price_avg
FROM (
    SELECT *, replace(<<trimmed: qty>>, ',', '') AS digits,
           <<plain_or_zero: replace(price, ',', '.')>> AS unit_price
    FROM <<lines>>
)
WHERE order_day IS NOT NULL
GROUP BY ALL
