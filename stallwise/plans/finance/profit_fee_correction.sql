WITH selected AS (
    SELECT hours_day AS order_day, day_hours
    FROM <<delivery_hours_daily>> JOIN <<report_days>> ON hours_day = target_day
), booked AS (
    SELECT shipment_or_service AS shipment_no, sum(fee) AS accrued FROM <<deliveries>>
    WHERE <<filled: shipment_or_service>> AND accepted_day IN (SELECT order_day FROM selected)
    GROUP BY ALL HAVING accrued > 0
), shared AS (
    SELECT line_id, accrued,
           CASE WHEN sum(amount) OVER shipment = 0 THEN accrued / count(*) OVER shipment
                ELSE accrued * amount / sum(amount) OVER shipment END AS share
    FROM <<lines>> JOIN booked USING (shipment_no) WHERE live
    WINDOW shipment AS (PARTITION BY shipment_no)
), fees AS (
    SELECT order_day AS report_day, product_id,
           sum(if(light_small, 11 * <<whole: qty>>, coalesce(accrued, tariff_fee))) AS in_full,
           sum(if(light_small, 11 * <<whole: qty>>, coalesce(share, tariff_fee))) AS once,
           sum(share) FILTER (light_small) AS unpaid
    FROM <<tariff_lines: selected>> LEFT JOIN shared USING (line_id)
    GROUP BY ALL
), restated AS (
    SELECT *, greatest(total_qty, 1) AS divisor, <<exact: total_sales>> AS sales,
           sales * <<exact: fee_rate>> + coalesce(once, 0)::DECIMAL(28, 8)
               + <<exact: fixed_fee>> * divisor AS all_selling,
           <<ratio: all_selling | divisor | 0.01>> AS new_selling,
           sales - (<<exact: cost_rub>> + new_selling) * divisor AS all_margin,
           <<ratio: all_margin | divisor | 0.01>> AS new_margin,
           (new_margin - <<exact: template_cost>> - <<exact: search_cost>>) * total_qty AS earned
    FROM <<operations_report>>
    JOIN (SELECT product_id, fee_rate, fixed_fee FROM <<product_catalog>>) USING (product_id)
    LEFT JOIN fees USING (report_day, product_id)
)
SELECT report_day, product_id, coalesce(in_full, 0) AS published_fee,
       coalesce(once, 0) AS corrected_fee, coalesce(unpaid, 0) AS light_share,
       total_profit AS published_profit, earned::DOUBLE AS corrected_profit,
       total_profit < 0 AND earned >= 0 AS false_loss
FROM restated
