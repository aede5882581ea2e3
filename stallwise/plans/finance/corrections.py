"""Correct published profit for accrued fees that were charged once per order line.

The report charges a shipment's full accrued fee to each of its lines, which overstates the cost of
products shipped together. Published rows are immutable, so the restated figures are written to a
separate table.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.functions.dates import day_of
from stallwise.functions.numbers import (
    money_sum,
    ratio_or_zero,
    round_half_away,
    unsigned_number,
)
from stallwise.operators.columns import named, require_columns
from stallwise.operators.days import Days, is_in_days, parse_days
from stallwise.operators.joins import SaltingPlan
from stallwise.operators.membership import apply_bloom_filter
from stallwise.plans.catalog.products import (
    get_product_details,
    with_materialized_catalog,
)
from stallwise.plans.finance import economics
from stallwise.plans.finance.economics import KEYS, STANDARD_COSTS, CostRules
from stallwise.plans.logistics.accruals import sum_fees_by_shipment, with_allocated_fees
from stallwise.plans.logistics.costs import priced_totals
from stallwise.plans.sales.lines import is_not_cancelled
from stallwise.sinks.commits import require_target
from stallwise.sinks.reports import Published, insert_snapshot
from stallwise.sinks.tables import BY_DAY, AppendTable
from stallwise.sources.tables import SellerData
from stallwise.workspace import checkpoint

FEE_COLUMNS = ("published_fee", "corrected_fee", "light_share")
CORRECTION_COLUMNS = (
    *KEYS,
    *FEE_COLUMNS,
    "published_profit",
    "corrected_profit",
    "false_loss",
)

_REPORT_COLUMNS = (
    "avg_price",
    "cost_rub",
    "template_cost",
    "search_cost",
    "total_qty",
    "total_profit",
)


def publish_corrections(
    data: SellerData,
    report_path: str,
    days: Days,
    target: str,
    rules: CostRules = STANDARD_COSTS,
) -> Published:
    """Restate the published report for ``days`` and insert the rows missing from ``target``."""
    require_target(target)
    table = AppendTable(data.spark, report_path, grain=BY_DAY)
    report = table.read(table.periods_of(parse_days(days)))
    restated = corrected_profit(data, report, days, rules)
    return insert_snapshot(restated, target, KEYS, days, distinct_keys=True)


def corrected_profit(
    data: SellerData, report: DataFrame, days: Days, rules: CostRules = STANDARD_COSTS
) -> DataFrame:
    """Compute CORRECTION_COLUMNS for each row of a report generated for ``days``.

    Only the per-unit fee changes; price, cost of goods and advertising costs come from the report.
    ``false_loss`` flags rows whose profit is negative as published but not after correction.
    """
    require_columns(report, [*KEYS, *_REPORT_COLUMNS], "the published report")
    data = with_materialized_catalog(data)
    hours_by_day, _ = economics.priced_days(data, days, rules)
    enriched = (
        report.select(*KEYS, *_REPORT_COLUMNS)
        .join(
            get_product_details(data["products"], ["fee_rate", "fixed_fee"]),
            "product_id",
            "left",
        )
        .join(_compute_fees(data, hours_by_day, rules), KEYS, "left")
        .fillna(0)
        .withColumn("avg_fee", ratio_or_zero("corrected_fee", "total_qty"))
    )
    profit_columns = named(
        published_profit=F.col("total_profit"),
        corrected_profit=round_half_away(F.expr("profit * total_qty")),
    )
    restated = economics.with_unit_profit(enriched).select(
        *KEYS, *FEE_COLUMNS, *profit_columns
    )
    return restated.selectExpr(
        "*", "published_profit < 0 AND corrected_profit >= 0 AS false_loss"
    )


def _compute_fees(
    data: SellerData, hours_by_day: Mapping[date, float], rules: CostRules
) -> DataFrame:
    """Compute FEE_COLUMNS per day and product.

    A ``light_small`` line keeps its flat fee; its allocated share is reported as ``light_share``.
    """
    shipment_fees = sum_fees_by_shipment(data["accruals"], hours_by_day).filter(
        "accrued > 0"
    )
    accrued_fees = checkpoint(shipment_fees.select("shipment_no", "accrued"))
    is_booked = F.isnotnull("accrued")
    charged_fees = priced_totals(
        data, hours_by_day, accrued_fees, rules.tariff, is_booked=is_booked
    )
    fee_shares = _aggregate_fee_shares(
        data["order_lines"], accrued_fees, hours_by_day
    ).withColumn("is_booked", F.lit(True))
    is_light = "nvl(light_small, false)"
    aggregates = named(
        published_fee=money_sum("fee"),
        corrected_fee=money_sum(
            F.expr(f"IF(is_booked AND NOT {is_light}, share, fee)")
        ),
        light_share=money_sum(F.expr(f"IF({is_light}, share, 0)")),
    )
    joined = charged_fees.join(
        fee_shares, ["order_day", "product_id", "is_booked"], "left"
    )
    return joined.groupBy(F.col("order_day").alias("report_day"), "product_id").agg(
        *aggregates
    )


def _aggregate_fee_shares(
    order_lines: DataFrame, accrued_fees: DataFrame, days: Mapping[date, float]
) -> DataFrame:
    """Allocate shipment fees to order lines and sum them per product for each of ``days``.

    A fee can be shared by lines from any day, so all lines are scanned. A Bloom filter limits the
    shuffle to lines that may belong to a shipment with an accrued fee.
    """
    lines = apply_bloom_filter(
        order_lines.filter(is_not_cancelled()), accrued_fees, "shipment_no"
    ).select(
        *("line_id", "shipment_no", "product_id"),
        *named(
            order_day=day_of("processed_at"), amount=unsigned_number("shipped_amount")
        ),
    )
    candidate_lines = checkpoint(lines)
    allocated_lines = with_allocated_fees(
        candidate_lines,
        accrued_fees,
        SaltingPlan.measure(candidate_lines, "shipment_no"),
        "inner",
    )
    report_lines = allocated_lines.filter(is_in_days("order_day", days))
    return report_lines.groupBy("order_day", "product_id").agg(
        money_sum("allocated").alias("share")
    )
