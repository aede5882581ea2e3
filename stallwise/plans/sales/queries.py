"""Predefined sales queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.functions.numbers import round_half_away
from stallwise.operators.days import Day, Days, parse_day
from stallwise.operators.lookback import sum_column
from stallwise.plans.periods import BACKTEST_DAYS, HISTORY_DAYS, REPORT_DAYS, TARGET_DAY
from stallwise.plans.sales import speed
from stallwise.plans.sales.daily import summarise_daily_sales
from stallwise.sinks.exports import RECORD_COLUMN, export_lines, with_sheet_record
from stallwise.sinks.tables import BY_MONTH
from stallwise.sources.tables import read_table
from stallwise.workspace import checkpoint, new_folder_path


def sales_windows(
    spark: SparkSession, data_dir: str, day: Day = TARGET_DAY
) -> DataFrame:
    """Sum units per product over the last 7, 14, 28, 60 and 90 days."""
    return speed.sum_sales_by_window(read_table(spark, data_dir, "order_lines"), day)


def peak_daily_sales(
    spark: SparkSession, data_dir: str, day: Day = TARGET_DAY
) -> DataFrame:
    """Return each product's peak daily sales over the last 28 days."""
    return speed.compute_peak_sales(
        read_table(spark, data_dir, "order_lines"), day
    ).drop("target_day")


def top_peak_product(
    spark: SparkSession, data_dir: str, day: Day = TARGET_DAY
) -> DataFrame:
    """Return the product and delivery region with the highest daily sales in the last 28 days."""
    lines = read_table(spark, data_dir, "order_lines")
    return speed.get_highest_peak(lines, day, ["product_id", "delivery_cluster"])


def weighted_daily_sales(
    spark: SparkSession,
    data_dir: str,
    day: Day = TARGET_DAY,
    weights: Mapping[int, float] = speed.WINDOW_WEIGHTS,
    windows: Sequence[int] = speed.WINDOWS,
) -> DataFrame:
    """Estimate daily sales per product by applying fixed weights to its window averages."""
    window_sums = speed.sum_sales_by_window(
        read_table(spark, data_dir, "order_lines"), day, windows=windows
    )
    estimate = speed.weighted_estimate(window_sums, weights, windows)
    return window_sums.select("product_id", estimate.alias("daily_sales"))


def dynamic_daily_sales(
    spark: SparkSession, data_dir: str, day: Day = TARGET_DAY
) -> DataFrame:
    """Estimate daily sales per product from its top three lookback windows."""
    estimates = speed.with_dynamic_estimate(sales_windows(spark, data_dir, day))
    return estimates.select("product_id", "top_windows", "daily_sales")


def cluster_daily_sales(
    spark: SparkSession, data_dir: str, day: Day = TARGET_DAY
) -> DataFrame:
    """Compute the dynamic and weighted daily sales estimates per delivery region."""
    window_sums = speed.sum_sales_by_window(
        read_table(spark, data_dir, "order_lines"), day, ["delivery_cluster"]
    )
    return speed.with_dynamic_estimate(window_sums).select(
        "delivery_cluster",
        "top_windows",
        "daily_sales",
        speed.weighted_estimate(window_sums, speed.WINDOW_WEIGHTS).alias(
            "weighted_sales"
        ),
    )


def rolling_sales_windows(
    spark: SparkSession, data_dir: str, days: Days = HISTORY_DAYS
) -> DataFrame:
    """Compute rolling window sums and peak daily sales per product for each of ``days``."""
    velocity = speed.compute_sales_velocity(
        read_table(spark, data_dir, "order_lines"), days
    )
    sum_columns = map(sum_column, speed.WINDOWS)
    return velocity.select("target_day", "product_id", *sum_columns, "max_daily_sales")


def sales_summary(
    spark: SparkSession, data_dir: str, days: Days = REPORT_DAYS
) -> DataFrame:
    """Return window sums per seller code and product, with the product's daily and peak sales."""
    return speed.summarise_sales(read_table(spark, data_dir, "order_lines"), days)


def cluster_sales_summary(
    spark: SparkSession, data_dir: str, days: Days = REPORT_DAYS
) -> DataFrame:
    """Return the sales summary broken down by delivery region."""
    lines = read_table(spark, data_dir, "order_lines")
    keys = ["seller_code", "product_id", "delivery_cluster"]
    return speed.summarise_sales(lines, days, keys).drop("max_daily_sales")


def daily_sales_backtest(
    spark: SparkSession, data_dir: str, days: Days = BACKTEST_DAYS
) -> DataFrame:
    """Backtest each daily sales estimate against actual sales in the following week."""
    return speed.backtest_estimates(read_table(spark, data_dir, "order_lines"), days)


def daily_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise quantity and price per order day and product."""
    return summarise_daily_sales(read_table(spark, data_dir, "order_lines"))


def report_records_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily summary as shared-sheet records, and return them."""
    summary = daily_product_summary(spark, data_dir).drop("line_count", "price_avg")
    report = summary.withColumn("price_sum", round_half_away("price_sum"))
    records = checkpoint(
        with_sheet_record(report).select("order_day", "product_id", RECORD_COLUMN)
    )
    export_lines(records, RECORD_COLUMN, new_folder_path(spark, "summary-records"))
    return records
