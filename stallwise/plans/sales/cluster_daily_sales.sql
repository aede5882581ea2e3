SELECT delivery_cluster, top_windows, daily_sales,
       0.4 * sum_7 / 7 + 0.3 * sum_14 / 14 + 0.15 * sum_28 / 28 + 0.1 * sum_60 / 60
           + 0.05 * sum_90 / 90 AS weighted_sales
FROM <<speed: delivery_cluster | 2025-08-26 | 2025-08-26>>
