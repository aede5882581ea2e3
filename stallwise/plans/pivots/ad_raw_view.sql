SELECT * EXCLUDE (category, cpc_order_count, cpc_orders_money, cpc_money_spent, extra)
         REPLACE (CASE WHEN placement IS NOT NULL
                       THEN coalesce(array_to_string(placement, ', '), '') END AS placement),
       <<leading: orders_money>> + <<leading: models_money>> AS revenue,
       CASE WHEN revenue = 0 THEN 0 ELSE 100 * <<leading: money_spent>> / revenue END AS cost_share
FROM ad_stats
WHERE contains(lower(campaign_title), 'boost') AND cost_share >= 25
