WITH daily AS (
    SELECT <<day: accrual_date>> AS accrual_day, count(*) AS row_count FROM accruals GROUP BY ALL
)
SELECT 'everything' AS request_name, * FROM daily
UNION ALL SELECT 'listed', * FROM daily WHERE accrual_day IN ('2025-08-03', '2025-08-21')
UNION ALL SELECT 'reversed', * FROM daily WHERE accrual_day BETWEEN '2025-08-01' AND '2025-08-08'
UNION ALL SELECT 'one_sided', * FROM daily WHERE accrual_day BETWEEN '2025-09-05' AND '2025-09-09'
UNION ALL SELECT 'yesterday', * FROM daily WHERE accrual_day = '2025-09-09'
