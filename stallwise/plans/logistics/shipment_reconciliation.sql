WITH ordered AS (
    SELECT shipment_no, count(*) AS all_lines, count(*) FILTER (live) AS kept,
           sum(amount) FILTER (live) AS amount
    FROM <<lines>> WHERE <<filled: shipment_no>> GROUP BY ALL
)
SELECT shipment_no, coalesce(all_lines, 0) AS line_count, coalesce(kept, 0) AS live_lines,
       coalesce(amount, 0) AS amount, coalesce(b.accrual_count, 0) AS accrual_count,
       coalesce(accrued, 0) AS accrued,
       CASE WHEN all_lines IS NULL THEN 'unknown_shipment'
            WHEN kept > 0 AND b.accrual_count > 0 THEN 'matched'
            WHEN kept > 0 THEN 'not_accrued'
            WHEN b.accrual_count > 0 THEN 'cancelled_but_accrued'
            ELSE 'cancelled' END AS outcome
FROM ordered FULL JOIN <<shipment_accrued_logistics>> AS b USING (shipment_no)
