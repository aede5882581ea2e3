"""Allocate the marketplace's booked delivery fees to order lines and reconcile shipments."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.functions.dates import day_of
from stallwise.functions.numbers import money_sum, unsigned_number
from stallwise.functions.text import equals_trimmed, is_filled
from stallwise.operators.columns import named, require_columns, with_computed_columns
from stallwise.operators.days import is_in_days
from stallwise.operators.evolution import drop_added_columns
from stallwise.operators.joins import SaltingPlan, salted_join
from stallwise.plans.sales.lines import is_not_cancelled

# The accrual type under which the marketplace books a delivery to the customer.
DELIVERY_CHARGE_TYPE = "Доставка покупателю"


def filter_delivery_accruals(
    accruals: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """Validate that ``required_columns`` exist and return the delivery accruals."""
    require_columns(accruals, ["accrual_type", *required_columns], "accruals")
    return drop_added_columns(accruals).filter(
        equals_trimmed("accrual_type", DELIVERY_CHARGE_TYPE)
    )


def get_booked_fees(accruals: DataFrame) -> DataFrame:
    """Return the delivery accruals that have a ``shipment_no``, with their fee as ``accrued``."""
    deliveries = filter_delivery_accruals(
        accruals, ["shipment_or_service", "logistics", "accepted_on"]
    )
    shipments = deliveries.withColumnRenamed("shipment_or_service", "shipment_no")
    return with_computed_columns(
        shipments.filter(is_filled("shipment_no")), accrued=unsigned_number("logistics")
    )


def sum_fees_by_shipment(
    accruals: DataFrame, days: Iterable[date] | None = None
) -> DataFrame:
    """Sum booked fees per shipment, optionally limited to accruals accepted on ``days``.

    Imported tables store ``accepted_day``, so for them the filter is pushed down to the scan.
    """
    fees = get_booked_fees(accruals)
    if "accepted_day" not in fees.columns:
        fees = with_computed_columns(fees, accepted_day=day_of("accepted_on"))
    if days is not None:
        fees = fees.filter(is_in_days("accepted_day", days))
    aggregations = named(
        accrual_count=F.count("*"),
        accrued=money_sum("accrued"),
        first_accepted_day=F.min("accepted_day"),
    )
    return fees.groupBy("shipment_no").agg(*aggregations)


def with_allocated_fees(
    lines: DataFrame, shipment_fees: DataFrame, salting: SaltingPlan, how: str = "left"
) -> DataFrame:
    """Add ``allocated``: each line's share of its shipment's booked fee, prorated by ``amount``.

    The fee is split equally if the amounts sum to 0. Shipment totals are aggregated and joined
    back to avoid skew, because a window would put all lines of a shipment into one task.
    """
    shipment_totals = (
        lines.groupBy("shipment_no")
        .agg(
            F.expr("count(*) AS shipment_lines"),
            F.expr("sum(amount) AS shipment_amount"),
        )
        .join(shipment_fees.select("shipment_no", "accrued"), "shipment_no")
    )
    share = "IF(shipment_amount > 0, amount / shipment_amount, 1 / shipment_lines)"
    joined = salted_join(
        lines, shipment_totals, "shipment_no", ["line_id"], how, salting
    )
    return joined.selectExpr("*", f"accrued * {share} AS allocated").drop(
        "shipment_amount"
    )


def allocate_fees(order_lines: DataFrame, accruals: DataFrame) -> DataFrame:
    """Allocate booked fees to non-cancelled lines, omitting shipments with no booked fees."""
    required_columns = ["line_id", "shipment_no", "status", "shipped_amount"]
    active_lines = require_columns(order_lines, required_columns, "order_lines").filter(
        is_not_cancelled()
    )
    lines = active_lines.select(
        "line_id", "shipment_no", unsigned_number("shipped_amount").alias("amount")
    )
    salting = SaltingPlan.measure(order_lines, "shipment_no")
    allocated = with_allocated_fees(
        lines, sum_fees_by_shipment(accruals), salting, "inner"
    )
    return allocated.select(
        "line_id", "shipment_no", "shipment_lines", "accrued", "allocated"
    )


def reconcile_shipments(order_lines: DataFrame, accruals: DataFrame) -> DataFrame:
    """Reconcile orders with booked fees, assigning an ``outcome`` to every shipment in either."""
    require_columns(
        order_lines, ["shipment_no", "status", "shipped_amount"], "order_lines"
    )
    lines = with_computed_columns(
        drop_added_columns(order_lines).filter(is_filled("shipment_no")),
        live=is_not_cancelled(),
        amount=unsigned_number("shipped_amount"),
    )
    shipment_totals = lines.groupBy("shipment_no").agg(
        F.expr("count(*) AS line_count"),
        F.expr("count_if(live) AS live_lines"),
        money_sum(F.expr("IF(live, amount, 0)")).alias("amount"),
    )
    shipment_fees = sum_fees_by_shipment(accruals).drop("first_accepted_day")
    outcome = """
        CASE WHEN line_count = 0 THEN 'unknown_shipment'
             WHEN live_lines > 0 THEN IF(accrual_count > 0, 'matched', 'not_accrued')
             ELSE IF(accrual_count > 0, 'cancelled_but_accrued', 'cancelled') END"""
    shipments = shipment_totals.join(shipment_fees, "shipment_no", "full").fillna(0)
    return shipments.withColumn("outcome", F.expr(outcome))
