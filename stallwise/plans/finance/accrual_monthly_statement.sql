WITH charges AS (
    SELECT strftime(<<day: accrual_date>>, '%Y-%m') AS accrual_month, coalesce(sku, '') AS sku,
           <<exact: <<leading: total>> >> AS amount,
           coalesce(list_position(['Доставка покупателю', 'Обработка возврата', 'Приём платежа',
                                   'Хранение на складе', 'Возмещение потери'],
                                  <<trimmed: accrual_type>>), 0) AS kind
    FROM accruals
)
SELECT accrual_month, sku, count(*) AS row_count,
       coalesce(round(sum(amount) FILTER (kind = 1), 2), 0)::DOUBLE AS delivery_sum,
       coalesce(round(sum(amount) FILTER (kind = 2), 2), 0)::DOUBLE AS return_sum,
       coalesce(round(sum(amount) FILTER (kind = 3), 2), 0)::DOUBLE AS payment_sum,
       coalesce(round(sum(amount) FILTER (kind = 4), 2), 0)::DOUBLE AS storage_sum,
       coalesce(round(sum(amount) FILTER (kind = 5), 2), 0)::DOUBLE AS compensation_sum,
       coalesce(round(sum(amount) FILTER (kind = 0), 2), 0)::DOUBLE AS other_sum,
       round(sum(amount), 2)::DOUBLE AS net_sum
FROM charges WHERE accrual_month IS NOT NULL GROUP BY ALL
