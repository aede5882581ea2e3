"""Sales per order day and product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.functions.numbers import (
    comma_decimal,
    grouped_integer,
    money_sum,
    null_to_zero,
    whole_number,
)
from stallwise.operators.columns import named, with_computed_columns
from stallwise.operators.days import Days, parse_days
from stallwise.plans.sales.lines import filter_dated_lines, is_not_cancelled, units


def summarise_daily_sales(
    order_lines: DataFrame, days: Days | None = None
) -> DataFrame:
    """Compute line count, quantity, and total and mean unit price. Invalid values count as 0."""
    selected_days = None if days is None else parse_days(days)
    lines = filter_dated_lines(
        order_lines, ["product_id", "qty", "price"], selected_days
    )
    agg_exprs = named(
        line_count=F.count("*"),
        qty_sum=null_to_zero(F.sum(grouped_integer("qty"))),
        price_sum=money_sum("price"),
    )
    parsed_lines = with_computed_columns(lines, price=comma_decimal("price"))
    summary = parsed_lines.groupBy("order_day", "product_id").agg(*agg_exprs)
    return summary.selectExpr("*", "price_sum / line_count AS price_avg")


def count_daily_arrivals(order_lines: DataFrame) -> DataFrame:
    """Count lines, units, and lines loaded over a day after the order day. Supports streaming."""
    lines = filter_dated_lines(order_lines, ["product_id", "qty", "loaded_at"])
    return lines.groupBy("order_day", "product_id").agg(
        F.expr("count(*) AS line_count"),
        F.expr("count_if(datediff(date(loaded_at), order_day) > 1) AS late_lines"),
        F.sum(units()).alias("units_sum"),
        F.expr("max(loaded_at) AS last_loaded_at"),
    )


def sum_shipped_quantities(order_lines: DataFrame, days: Days) -> DataFrame:
    """Sum the integer quantities of non-cancelled lines as ``total_qty``."""
    lines = filter_dated_lines(
        order_lines, ["product_id", "qty", "status"], parse_days(days)
    )
    total_qty = F.sum(whole_number("qty")).alias("total_qty")
    return (
        lines.filter(is_not_cancelled())
        .groupBy("order_day", "product_id")
        .agg(total_qty)
    )
