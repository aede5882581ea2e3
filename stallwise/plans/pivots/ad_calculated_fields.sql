SELECT doc_id, revenue, spend,
       CASE WHEN clicks = 0 THEN 0 ELSE spend / clicks END AS cost_per_click,
       CASE WHEN spend = 0 THEN -1 ELSE revenue / spend END AS return_on_spend,
       CASE WHEN sold = 0 THEN 0 ELSE (revenue - spend) / sold END AS net_per_order
FROM (
    SELECT doc_id, <<leading: click_count>> AS clicks, <<leading: order_count>> AS sold,
           <<leading: orders_money>> + <<leading: models_money>> + <<leading: cpc_orders_money>>
               AS revenue,
           <<leading: money_spent>> + <<leading: cpc_money_spent>> AS spend
    FROM ad_stats
)
