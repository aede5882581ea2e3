WITH selected AS (
    SELECT hours_day AS order_day, day_hours FROM <<delivery_hours_daily>>
), booked AS (
    SELECT shipment_or_service AS shipment_no, sum(fee) AS accrued FROM <<deliveries>>
    WHERE <<filled: shipment_or_service>> AND accepted_day IN (SELECT order_day FROM selected)
    GROUP BY ALL
), charged AS (
    SELECT order_day, product_id, <<whole: qty>> AS pieces, amount,
           CASE WHEN light_small THEN 11 * pieces
                WHEN coalesce(accrued, 0) <= 0 THEN tariff_fee
                WHEN sum(amount) OVER shipment = 0 THEN accrued / count(*) OVER shipment
                ELSE accrued * amount / sum(amount) OVER shipment END AS fee
    FROM <<tariff_lines: selected>> LEFT JOIN booked USING (shipment_no)
    WINDOW shipment AS (PARTITION BY shipment_no)
)
SELECT *, CASE WHEN qty > 0 THEN amount / qty ELSE 0 END AS avg_price,
       CASE WHEN qty > 0 THEN fee / qty ELSE 0 END AS avg_fee
FROM (
    SELECT order_day, product_id, sum(pieces)::BIGINT AS qty, sum(amount) AS amount, sum(fee) AS fee
    FROM charged GROUP BY ALL
)
