SELECT shipment_or_service AS shipment_no, count(*) AS accrual_count, sum(fee) AS accrued,
       min(accepted_day) AS first_accepted_day
FROM <<deliveries>>
WHERE <<filled: shipment_or_service>>
GROUP BY ALL
