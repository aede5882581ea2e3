WITH RECURSIVE uses AS (
    SELECT <<clean_id: product_id>> AS product_key, nullif(<<trimmed: seller_code>>, '') AS code,
           sum(units) AS units
    FROM <<lines>> WHERE <<filled: product_id>> GROUP BY ALL
), reach AS (
    SELECT product_key, product_key AS other FROM uses
    UNION
    SELECT reach.product_key, b.product_key
    FROM reach JOIN uses AS a ON a.product_key = reach.other JOIN uses AS b ON a.code = b.code
), members AS (
    SELECT product_key, min(other) AS group_key FROM reach GROUP BY ALL
), totals AS (
    SELECT group_key, count(DISTINCT product_key) AS group_products,
           count(DISTINCT code) AS group_codes, sum(units) AS group_units
    FROM members JOIN uses USING (product_key) GROUP BY ALL
)
SELECT * FROM members JOIN totals USING (group_key)
