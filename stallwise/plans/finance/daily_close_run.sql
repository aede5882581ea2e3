SELECT table_name, report_day, count(*) AS row_count, sum(quantity)::BIGINT AS control_total
FROM (
    SELECT 'operations_report' AS table_name, report_day, total_qty AS quantity
    FROM <<sales_channel_split>>
    WHERE report_day IN (SELECT hours_day FROM <<delivery_hours_daily>>)
    UNION ALL
    SELECT 'stock_purchase_plan', plan_day, purchase_qty FROM <<stock_purchase_plan>>
    UNION ALL
    SELECT 'cluster_replenishment_plan', plan_day, replenish_qty FROM <<cluster_replenishment_plan>>
)
GROUP BY ALL
