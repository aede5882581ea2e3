"""Predefined queries that train a model, save it, and compute results from the saved weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.models import delivery_fees, demand
from stallwise.models.linear import load_weights, save_weights
from stallwise.operators.days import Day, Days, parse_day
from stallwise.plans.periods import BACKTEST_DAYS
from stallwise.sinks.tables import SnapshotTable
from stallwise.sources.tables import SellerData, read_table
from stallwise.workspace import checkpoint, new_folder_path


def learned_window_weights(
    spark: SparkSession, data_dir: str, days: Days = BACKTEST_DAYS
) -> DataFrame:
    """Return the window weights that best predict daily sales on the given days."""
    path = new_folder_path(spark, "window-weights")
    example_count = demand.train_window_weights(
        read_table(spark, data_dir, "order_lines"), days, path
    )
    weights_df = SnapshotTable(spark, path).read()
    return weights_df.selectExpr(
        "int(feature) AS window_days", f"{example_count}L AS example_count", "weight"
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, last_day: Day = "2025-09-07"
) -> DataFrame:
    """Return forecast and actual sales per product for the week after ``last_day``."""
    lines = read_table(spark, data_dir, "order_lines")
    path = new_folder_path(spark, "demand-model")
    save_weights(spark, demand.train_forecast(lines, last_day), path)
    return demand.forecast_week(lines, last_day, load_weights(spark, path))


def logistics_fee_model(
    spark: SparkSession, data_dir: str, predict_from: Day = "2025-09-06"
) -> DataFrame:
    """Predict delivery fees from ``predict_from`` onward, training on earlier orders' booked fees."""
    shipments = checkpoint(
        delivery_fees.get_single_line_shipments(SellerData(spark, data_dir))
    )
    is_training = F.col("order_day") < parse_day(predict_from)
    path = new_folder_path(spark, "fee-model")
    save_weights(
        spark, delivery_fees.train_fee_model(shipments.filter(is_training)), path
    )
    predictions_df = delivery_fees.with_predicted_fee(
        shipments.filter(~is_training), load_weights(spark, path)
    )
    return predictions_df.select("shipment_no", "actual_fee", "predicted_fee")
