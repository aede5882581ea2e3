"""Restate published logistics costs for late-arriving order lines and accruals.

An accrued fee replaces the tariff estimate on lines that may be weeks old. Only the order days
affected by late rows are recomputed and overwritten.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from stallwise.functions.numbers import money_sum
from stallwise.operators.columns import named
from stallwise.plans.logistics import costs
from stallwise.plans.logistics.accruals import sum_fees_by_shipment
from stallwise.plans.logistics.tariff import Tariff
from stallwise.plans.sales.lines import filter_dated_lines, is_not_cancelled
from stallwise.sinks.tables import BY_DAY, SnapshotTable
from stallwise.sources.tables import SellerData
from stallwise.workspace import checkpoint

COST_KEYS = ("order_day", "product_id")

# Columns that describe a day's latest restatement, with their defaults for the initial publish.
CHANGE_COLUMN_DEFAULTS = {"late_lines": "0L", "late_fee": "0D", "repriced_lines": "0L"}


def get_cost_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the cost table, which has one row per order day and product."""
    return SnapshotTable(spark, path, day="order_day", grain=BY_DAY)


def publish_costs(
    data: SellerData,
    output_path: str,
    cutoff: datetime,
    tariff: Tariff | None = None,
    hours: costs.Hours = costs.HAND_KEPT,
) -> SnapshotTable:
    """Write costs for the order lines and accruals loaded before ``cutoff``."""
    is_on_time = f"NOT {_is_late(cutoff)}"
    on_time_tables = {
        name: data[name].filter(is_on_time) for name in ("order_lines", "accruals")
    }
    daily_costs = costs.costs_for_hours(
        data.replacing(**on_time_tables), costs.resolve_hours(data, hours), tariff
    )
    default_exprs = [
        f"{default} AS {name}" for name, default in CHANGE_COLUMN_DEFAULTS.items()
    ]
    initial_costs = daily_costs.selectExpr(
        *COST_KEYS, "qty", "amount", "fee", *default_exprs
    )
    table = get_cost_table(data.spark, output_path)
    table.replace_periods(costs.with_averages(initial_costs))
    return table


def restate_costs(
    data: SellerData,
    output_path: str,
    cutoff: datetime,
    tariff: Tariff | None = None,
    hours: costs.Hours = costs.HAND_KEPT,
) -> SnapshotTable:
    """Apply rows loaded at or after ``cutoff``. The update is idempotent and atomic across days.

    ``late_lines`` and ``late_fee`` hold the count and total fee of late lines. ``repriced_lines``
    counts the earlier lines whose fee now includes a late accrual.
    """
    table = get_cost_table(data.spark, output_path)
    is_late = _is_late(cutoff)
    hours_by_day = costs.resolve_hours(data, hours)
    late_fees = sum_fees_by_shipment(
        data["accruals"].filter(is_late), hours_by_day
    ).filter("accrued > 0")
    repriced_shipments = checkpoint(
        late_fees.selectExpr("shipment_no", "true AS has_late_fee")
    )

    required_columns = ["shipment_no", "status", "loaded_at"]
    lines = filter_dated_lines(
        data["order_lines"], required_columns, hours_by_day
    ).filter(is_not_cancelled())
    shipments = lines.selectExpr(
        "order_day", "shipment_no", f"{is_late} AS is_late"
    ).distinct()
    affected_shipments = shipments.join(
        repriced_shipments, "shipment_no", "left"
    ).filter("is_late OR has_late_fee")
    affected_days = table.periods_in(affected_shipments)
    if not affected_days:
        return table

    partial_totals = costs.priced_totals(
        data,
        {
            day: value
            for day, value in hours_by_day.items()
            if str(day) in affected_days
        },
        sum_fees_by_shipment(data["accruals"], hours_by_day).join(
            repriced_shipments, "shipment_no", "left"
        ),
        tariff,
        is_late=F.expr(is_late),
        is_repriced=F.expr(f"has_late_fee AND NOT {is_late}"),
    )
    agg_exprs = named(
        qty=F.sum("qty"),
        amount=money_sum("amount"),
        fee=money_sum("fee"),
        late_lines=F.expr("sum(IF(is_late, line_count, 0))"),
        late_fee=money_sum(F.expr("IF(is_late, fee, 0)")),
        repriced_lines=F.expr(
            "sum(IF(is_repriced AND light_small IS NOT TRUE, line_count, 0))"
        ),
    )
    table.replace_periods(
        costs.with_averages(partial_totals.groupBy(*COST_KEYS).agg(*agg_exprs))
    )
    return table


def _is_late(cutoff: datetime) -> str:
    return f"(loaded_at >= TIMESTAMP_NTZ '{cutoff.isoformat()}')"
