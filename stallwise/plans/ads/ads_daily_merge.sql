SELECT ad_day, sku,
       <<kind_sum: order | order_count>> AS search_orders,
       <<kind_sum: order | orders_money>> AS search_revenue,
       <<kind_sum: order | money_spent>> AS search_spent,
       <<kind_sum: order | cpc_order_count>> AS cpc_orders,
       <<kind_sum: order | cpc_orders_money>> AS cpc_revenue,
       <<kind_sum: order | cpc_money_spent>> AS cpc_spent,
       <<kind_sum: template | order_count>> AS template_orders,
       <<kind_sum: template | model_count>> AS template_models,
       <<kind_sum: template | orders_money>> AS template_revenue,
       <<kind_sum: template | models_money>> AS template_models_revenue,
       <<kind_sum: template | money_spent>> AS template_spent
FROM <<documents>>
WHERE ad_day IS NOT NULL AND sku IS NOT NULL
  AND (ad_kind = 'order' OR (ad_kind = 'template' AND campaign_id IS DISTINCT FROM '50000001'))
GROUP BY ALL
