"""Predefined queries on shared sheets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.functions.dates import midnight_ms
from stallwise.functions.numbers import plain_number
from stallwise.operators.days import Days
from stallwise.plans.periods import SHEET_PLAN_DAYS
from stallwise.plans.sheets import planning
from stallwise.plans.stock.levels import CHANNELS
from stallwise.sources.tables import SellerData, read_table
from stallwise.workspace import checkpoint, new_folder_path

DUE_DAYS = ("2025-08-30", "2025-08-31", "2025-09-02")
EXPEDITED_CHANNELS = (CHANNELS["fast"], CHANNELS["express"])
DEFAULT_FIELDS = {}


def sheets_to_purchase_plan(
    spark: SparkSession, data_dir: str, days: Days = SHEET_PLAN_DAYS
) -> DataFrame:
    """Publish the purchase plan using the in-transit stock and costs from the sheets."""
    target = new_folder_path(spark, "sheet-plan")
    result = planning.plan_from_sheets(SellerData(spark, data_dir), days, target)
    record_counts = result.products.select("product_id", "sheet_records")
    return result.plan.rows.join(record_counts, "product_id").select(
        *("plan_day", "product_id", "seller_code", "sheet_records"),
        *(
            "express_qty",
            "fast_qty",
            "slow_qty",
            "cost_rmb",
            "daily_sales",
            "max_daily_sales",
        ),
        *(
            "cover_days",
            "promotable_qty",
            "overseas_need",
            "shelf_need",
            "transit_need",
        ),
        *("purchase_qty", "cover_after", "total_value"),
    )
