"""Predefined queries for delivery times and logistics costs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stallwise.operators.days import Days
from stallwise.operators.joins import join_null_safe
from stallwise.plans.logistics import accruals, hours, restatement
from stallwise.plans.periods import INITIAL_PUBLISH_CUTOFF
from stallwise.sources.tables import SellerData, read_table
from stallwise.workspace import new_folder_path


def delivery_hours_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manually recorded delivery time per day, in whole hours."""
    return hours.average_manual_hours(read_table(spark, data_dir, "delivery_hours"))


def accrual_delivery_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean delivery time per day from accruals."""
    daily = hours.average_accrual_hours(read_table(spark, data_dir, "accruals"))
    return daily.withColumnRenamed("hours_day", "accepted_day")


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily median and tail delivery times, which the mean does not capture."""
    daily = hours.estimate_hour_quantiles(read_table(spark, data_dir, "accruals"))
    return daily.withColumnRenamed("hours_day", "accepted_day")


def shipment_accrued_logistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the accrued logistics fees per shipment."""
    return accruals.sum_fees_by_shipment(read_table(spark, data_dir, "accruals"))


def logistics_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each shipment's accrued fee across its order lines to avoid double counting."""
    data = SellerData(spark, data_dir)
    return accruals.allocate_fees(data["order_lines"], data["accruals"])


def shipment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ordered shipments with delivery accruals in both directions."""
    data = SellerData(spark, data_dir)
    return accruals.reconcile_shipments(data["order_lines"], data["accruals"])


def logistics_late_restatement(
    spark: SparkSession, data_dir: str, cutoff: datetime = INITIAL_PUBLISH_CUTOFF
) -> DataFrame:
    """Publish logistics costs, restate them with late-arriving rows, and compare both versions."""
    data = SellerData(spark, data_dir)
    output_path = new_folder_path(spark, "costs")
    keys = restatement.COST_KEYS
    published = restatement.publish_costs(data, output_path, cutoff).read()
    initial = published.selectExpr(*keys, "qty AS first_qty", "fee AS first_fee")
    restated = restatement.restate_costs(data, output_path, cutoff).read()
    comparison = join_null_safe(restated, initial, keys)
    return comparison.select(
        *initial.columns, "qty", "amount", "fee", *restatement.CHANGE_COLUMN_DEFAULTS
    )
