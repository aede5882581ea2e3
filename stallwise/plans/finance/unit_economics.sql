WITH selected AS (
    SELECT hours_day AS order_day, day_hours
    FROM <<delivery_hours_daily>> JOIN <<report_days>> ON hours_day = target_day
), sold AS (
    SELECT p.*, coalesce(qty, 0) AS qty, coalesce(avg_price, 0) AS avg_price,
           coalesce(avg_fee, 0) AS avg_fee, greatest(c.qty, 1) AS divisor,
           CASE WHEN c.qty > 0 THEN amount ELSE 0 END AS sales,
           CASE WHEN c.qty > 0 THEN fee ELSE 0 END AS fees
    FROM <<product_days>> AS p
    LEFT JOIN <<costs: selected>> AS c ON c.order_day = report_day AND c.product_id = p.product_id
), costed AS (
    SELECT *, sales * <<exact: fee_rate>> + fees + <<exact: fixed_fee>> * divisor AS all_selling,
           <<ratio: all_selling | divisor | 0.01>> AS selling_cost,
           <<ratio: template_spent | qty | 0.01>> AS template_cost,
           <<ratio: search_spent | qty | 0.01>> AS search_cost
    FROM sold
), margins AS (
    SELECT *, sales - (<<exact: cost_rub>> + selling_cost) * divisor AS all_margin,
           <<ratio: all_margin | divisor | 0.01>> AS margin
    FROM costed
)
SELECT report_day, product_id, qty, avg_price, avg_fee, selling_cost::DOUBLE AS selling_cost,
       margin::DOUBLE AS margin, template_cost::DOUBLE AS template_cost,
       search_cost::DOUBLE AS search_cost, (margin - template_cost - search_cost)::DOUBLE AS profit
FROM margins
