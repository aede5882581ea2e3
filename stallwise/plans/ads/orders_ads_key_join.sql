WITH sales AS (
    SELECT order_day AS key_day, <<clean_id: product_id>> AS product_key,
           count(*) AS line_count, sum(units) AS units_sum
    FROM <<lines>> GROUP BY ALL
), ads AS (
    SELECT <<day: stat_date>> AS key_day, <<clean_id: any_sku>> AS product_key,
           count(*) AS docs, sum(<<loose: money_spent>>) AS spent
    FROM (SELECT *, coalesce(sku, <<old_key: SKU>>) AS any_sku FROM ad_stats) GROUP BY ALL
)
SELECT sales.*, coalesce(docs, 0) AS ad_docs, coalesce(spent, 0) AS ad_spent
FROM sales LEFT JOIN ads USING (key_day, product_key)
WHERE key_day IS NOT NULL AND product_key IS NOT NULL
