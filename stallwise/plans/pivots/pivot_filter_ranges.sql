SELECT ad_kind, measure_name, min(number) AS min_value, max(number) AS max_value,
       count(*) FILTER (number != 0) AS nonzero_docs
FROM (
    SELECT ad_kind, measure_name, <<leading: cell>> AS number
    FROM ad_stats UNPIVOT INCLUDE NULLS (cell FOR measure_name IN (
        view_count, click_count, order_count, orders_money, money_spent, model_count, models_money,
        cpc_order_count, cpc_orders_money, cpc_money_spent))
)
GROUP BY ALL
