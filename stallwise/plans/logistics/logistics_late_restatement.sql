WITH selected AS (SELECT hours_day AS order_day, day_hours FROM <<delivery_hours_daily>>),
booked AS (
    SELECT shipment_or_service AS shipment_no, sum(fee) AS accrued,
           sum(fee) FILTER (loaded_at < TIMESTAMP '2025-09-08') AS first_accrued,
           bool_or(loaded_at >= TIMESTAMP '2025-09-08' AND fee > 0) AS has_late_fee
    FROM <<deliveries>>
    WHERE <<filled: shipment_or_service>> AND accepted_day IN (SELECT order_day FROM selected)
    GROUP BY ALL
), priced AS (
    SELECT order_day, product_id, amount, <<whole: qty>> AS units,
           loaded_at >= TIMESTAMP '2025-09-08' AS late,
           has_late_fee AND light_small IS NOT TRUE AS repriced,
           CAST(CASE WHEN light_small THEN 11 * <<whole: qty>> WHEN accrued > 0 THEN accrued
                     ELSE tariff_fee END AS DECIMAL(28, 8)) AS final_charge,
           CAST(CASE WHEN light_small THEN 11 * <<whole: qty>>
                     WHEN first_accrued > 0 THEN first_accrued
                     ELSE tariff_fee END AS DECIMAL(28, 8)) AS first_charge
    FROM <<tariff_lines: selected>> LEFT JOIN booked USING (shipment_no)
)
SELECT order_day, product_id, (sum(units) FILTER (NOT late))::BIGINT AS first_qty,
       (sum(first_charge) FILTER (NOT late))::DOUBLE AS first_fee, sum(units)::BIGINT AS qty,
       sum(<<exact: amount>>)::DOUBLE AS amount, sum(final_charge)::DOUBLE AS fee,
       count(*) FILTER (late) AS late_lines,
       coalesce(sum(final_charge) FILTER (late), 0)::DOUBLE AS late_fee,
       count(*) FILTER (repriced AND NOT late) AS repriced_lines
FROM priced GROUP BY order_day, product_id
