WITH spending AS (
    SELECT <<clean_id: sku>> AS product_key,
           sum(search_spent + cpc_spent + template_spent) AS ad_spent
    FROM <<ads_daily_merge>>
    WHERE ad_day BETWEEN DATE '2025-08-20' AND DATE '2025-08-26' GROUP BY ALL
)
SELECT product_id, daily_sales, inbound_days, purchased_days,
       (40 - inbound_days) * daily_sales AS missing_qty, ad_spent
FROM <<stock_cover_days>> JOIN spending ON product_key = <<clean_id: product_id>>
WHERE daily_sales > 0 AND ad_spent > 0 AND inbound_days < 40
