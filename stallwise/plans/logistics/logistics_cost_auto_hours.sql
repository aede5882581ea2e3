WITH selected AS (SELECT accepted_day AS order_day, day_hours FROM <<accrual_delivery_hours>>)
SELECT * REPLACE (amount::DOUBLE AS amount, fee::DOUBLE AS fee) FROM <<costs: selected>>
