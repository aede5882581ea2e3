WITH selected AS (SELECT hours_day AS order_day, day_hours FROM <<delivery_hours_daily>>)
SELECT line_id, litres, coef, pct, old_fee, new_fee, tariff_fee FROM <<tariff_lines: selected>>
