SELECT line_id, shipment_no, count(*) OVER shipment AS shipment_lines, accrued,
       CASE WHEN sum(amount) OVER shipment = 0 THEN accrued / count(*) OVER shipment
            ELSE accrued * amount / sum(amount) OVER shipment END AS allocated
FROM <<lines>> JOIN <<shipment_accrued_logistics>> USING (shipment_no)
WHERE live
WINDOW shipment AS (PARTITION BY shipment_no)
