"""Stock levels by supply chain stage, days of cover and stock valuation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.errors import InputError
from stallwise.functions.keys import barcode_product_id
from stallwise.functions.numbers import (
    cut,
    days_of_cover,
    money_sum,
    null_to_zero,
    plain_number,
    round_half_away,
)
from stallwise.operators.columns import (
    named,
    require_columns,
    row_sum,
    running_totals,
    with_computed_columns,
)
from stallwise.operators.days import Days, explode_days
from stallwise.plans.catalog.products import get_product_details
from stallwise.plans.sales.speed import (
    DEFAULT_VELOCITY_CONFIG,
    VelocityConfig,
    compute_sales_velocity,
)
from stallwise.sources.tables import SellerData

# Supply chain stages, closest to the customer first. Landed stock has its freight and duty paid.
LANDED_STAGES = ("shelf", "inbound", "overseas")
UPSTREAM_STAGES = ("express", "fast", "slow", "local", "purchased")
STAGES = LANDED_STAGES + UPSTREAM_STAGES

# Head-haul freight channels, mapped to their labels in the stock sheet.
CHANNELS = {"express": "7日达", "fast": "普快", "slow": "普慢"}

ROUBLES_PER_YUAN = 11.5


def marketplace_stock_aggregates() -> list[Column]:
    """Return the ``shelf_qty`` and ``inbound_qty`` aggregate expressions for warehouse stock."""
    return named(
        shelf_qty=null_to_zero(F.sum("free_to_sell_amount")),
        inbound_qty=null_to_zero(F.sum("promised_amount")),
    )


def aggregate_marketplace_stock(warehouse_stock: DataFrame) -> DataFrame:
    """Sum shelf and inbound stock per product across all marketplace warehouses."""
    required_columns = ["sku", "free_to_sell_amount", "promised_amount"]
    require_columns(warehouse_stock, required_columns, "warehouse_stock")
    return warehouse_stock.groupBy(F.expr("string(sku) AS product_id")).agg(
        *marketplace_stock_aggregates()
    )


def aggregate_supply_stock(stage_stock: DataFrame) -> DataFrame:
    """Sum stock per product for the six stages upstream of the marketplace.

    Overseas and head-haul quantities are truncated to whole units per record before summing.
    """
    require_columns(stage_stock, ["stage", "fnsku", "channel", "qty"], "stage_stock")
    records = with_computed_columns(
        stage_stock, product_id=barcode_product_id("fnsku"), qty=plain_number("qty")
    )
    shipped_conditions = {"overseas": "stage = 'overseas'"} | {
        stage: f"stage = 'head_haul' AND channel = '{channel}'"
        for stage, channel in CHANNELS.items()
    }
    aggregates = {
        f"{stage}_qty": F.sum(cut(F.expr(f"IF({condition}, qty, 0)")))
        for stage, condition in shipped_conditions.items()
    } | {
        f"{stage}_qty": money_sum(F.expr(f"IF(stage = '{stage}', qty, 0)"))
        for stage in ("local", "purchased")
    }
    return records.groupBy("product_id").agg(*named(**aggregates))


def compute_stock_levels(
    data: SellerData, detail_columns: Sequence[str] = ()
) -> DataFrame:
    """Return every catalog product with its ``detail_columns`` and a ``<stage>_qty`` per stage."""
    return (
        get_product_details(data["products"], detail_columns)
        .join(
            aggregate_marketplace_stock(data["warehouse_stock"]), "product_id", "left"
        )
        .join(aggregate_supply_stock(data["stage_stock"]), "product_id", "left")
        .fillna(0)
    )


def with_cover_days(stock: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Add ``<stage>_days``: cumulative days of cover through each stage at ``daily_sales``.

    Each stage's cover is truncated to whole days before summing. Stages without a quantity column
    are skipped.
    """
    require_columns(stock, ["daily_sales"], "the stock")
    cover_by_stage = {
        f"{stage}_days": days_of_cover(f"{stage}_qty", "daily_sales")
        for stage in stages
        if f"{stage}_qty" in stock.columns
    }
    return stock.withColumns(running_totals(cover_by_stage))


def compute_stock_cover(
    stock: DataFrame,
    order_lines: DataFrame,
    days: Days,
    velocity_config: VelocityConfig = DEFAULT_VELOCITY_CONFIG,
) -> DataFrame:
    """Join current stock to the sales velocity for each ``target_day`` and add days of cover."""
    velocity = compute_sales_velocity(
        order_lines.filter("product_id IS NOT NULL"), days, rules=velocity_config
    )
    daily_stock = explode_days(stock, days, "target_day")
    return with_cover_days(
        daily_stock.join(velocity, ["product_id", "target_day"], "left").fillna(0)
    )


def with_stock_value(
    stock: DataFrame, roubles_per_yuan: float = ROUBLES_PER_YUAN
) -> DataFrame:
    """Add the stock's value in yuan: landed stages at ``cost_rub``, the others at ``cost_rmb``."""
    require_columns(stock, ["cost_rub", "cost_rmb"], "the stock")
    if not roubles_per_yuan > 0:
        raise InputError("the currency rate must be positive")

    def compute_value(stages: Sequence[str], cost_column: str) -> Column:
        return row_sum([f"{stage}_qty" for stage in stages]) * round_half_away(
            cost_column
        )

    valuation = stock.withColumns(
        {
            "landed_value": round_half_away(
                compute_value(LANDED_STAGES, "cost_rub") / roubles_per_yuan
            ),
            "upstream_value": round_half_away(
                compute_value(UPSTREAM_STAGES, "cost_rmb")
            ),
        }
    )
    total = round_half_away(F.expr("landed_value + upstream_value"))
    return valuation.withColumn("total_value", cut(total))
