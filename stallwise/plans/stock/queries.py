"""Predefined queries on stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwise.operators.days import Day, Days
from stallwise.plans.catalog.products import SIZE_COLUMNS
from stallwise.plans.periods import REPORT_DAYS, TARGET_DAY
from stallwise.plans.stock import feeds, levels
from stallwise.sinks.exports import export_csv
from stallwise.sinks.tables import SnapshotTable
from stallwise.sources.tables import SellerData, read_table
from stallwise.workspace import checkpoint, new_folder_path


def stock_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's stock at all eight supply chain stages."""
    return levels.compute_stock_levels(SellerData(spark, data_dir))


def stock_cover_days(
    spark: SparkSession, data_dir: str, day: Day = TARGET_DAY
) -> DataFrame:
    """Return each product's cumulative days of cover, from shelf stock through open purchases."""
    data = SellerData(spark, data_dir)
    cover = levels.compute_stock_cover(
        levels.compute_stock_levels(data), data["order_lines"], day
    )
    return cover.select(
        "product_id", "daily_sales", *[f"{stage}_days" for stage in levels.STAGES]
    )


def stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value of each product's stock in yuan."""
    stock = levels.compute_stock_levels(
        SellerData(spark, data_dir), ["cost_rub", "cost_rmb"]
    )
    valuation = levels.with_stock_value(stock)
    return valuation.select(
        "product_id", "landed_value", "upstream_value", "total_value"
    )


def stock_pages_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fetched stock pages into a table, and return its totals per product."""
    responses = read_table(spark, data_dir, "api_responses")
    table = feeds.load_stock_pages(responses, new_folder_path(spark, "stock-count"))
    return feeds.sum_stock_by_sku(table.read())


def product_volumes_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fetched product sizes as CSV, and return each product's shipping volume."""
    sizes = checkpoint(
        feeds.product_sizes(read_table(spark, data_dir, "api_responses"))
    )
    export_csv(sizes, new_folder_path(spark, "product-sizes"))
    return sizes.select("sku", "offer_id", *SIZE_COLUMNS, "litres")


def stock_snapshot_refresh(
    spark: SparkSession, data_dir: str, num_loads: int = 2
) -> DataFrame:
    """Overwrite the stored stock with the fetched snapshot, and return the diff per warehouse.

    Each load is an idempotent full refresh, so repeating it does not change the result.
    """
    data = SellerData(spark, data_dir)
    folder = new_folder_path(spark, "stock-tables")
    SnapshotTable(spark, f"{folder}/warehouse_stock").replace_periods(
        data["warehouse_stock"]
    )
    old_snapshot = read_table(spark, folder, "warehouse_stock")
    for _ in range(num_loads):
        feeds.load_stock_pages(data["api_responses"], f"{folder}/warehouse_stock")
    return feeds.diff_stock_snapshots(
        old_snapshot, read_table(spark, folder, "warehouse_stock")
    )
