WITH following AS (
    SELECT target_day, product_id, sum(units) / 7 AS actual
    FROM <<lines>> JOIN <<days: 2025-08-16 | 2025-09-07>> ON order_day - target_day BETWEEN 1 AND 7
    GROUP BY ALL
), estimates AS (
    SELECT target_day, coalesce(actual, 0) AS actual,
           unnest(['dynamic', 'weighted', 'last_week']) AS estimator,
           unnest([daily_sales,
                   0.4 * sum_7 / 7 + 0.3 * sum_14 / 14 + 0.15 * sum_28 / 28 + 0.1 * sum_60 / 60
                       + 0.05 * sum_90 / 90,
                   sum_7 / 7]) AS estimate
    FROM <<speed: product_id | 2025-08-16 | 2025-09-07>>
    LEFT JOIN following USING (target_day, product_id)
    WHERE product_id IS NOT NULL
)
SELECT target_day, estimator, count(*) AS product_count, sum(estimate) AS estimate_sum,
       sum(actual) AS actual_sum, avg(abs(estimate - actual)) AS mean_abs_error
FROM estimates GROUP BY ALL
