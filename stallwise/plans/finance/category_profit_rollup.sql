SELECT *, CASE WHEN total_sales > 0 THEN total_profit / total_sales ELSE 0 END AS profit_rate
FROM (
    SELECT (2 - grouping(category) - grouping(report_day))::INT AS depth, category, report_day,
           count(DISTINCT product_id) FILTER (total_qty > 0) AS selling_products,
           sum(total_qty)::BIGINT AS total_qty,
           round(sum(<<exact: total_sales>>), 2)::DOUBLE AS total_sales,
           round(sum(<<exact: total_profit>>), 2)::DOUBLE AS total_profit,
           round(sum(<<exact: total_template_cost + total_search_cost>>), 2)::DOUBLE AS ad_cost
    FROM <<operations_report>>
    GROUP BY ROLLUP (category, report_day)
)
