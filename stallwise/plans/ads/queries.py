"""Predefined advertising queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwise.operators.days import Days, parse_days
from stallwise.operators.filters import ExclusionRule
from stallwise.plans.ads import campaigns, product_reports
from stallwise.plans.periods import BACKFILL_DAYS
from stallwise.sources.tables import SellerData, read_table
from stallwise.workspace import new_folder_path

AUTOMATIC_PLACEMENTS = ExclusionRule(
    "placement", ["PLACEMENT_SMART", "PLACEMENT_CARD"], ignore_case=True
)


def campaign_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current list of advertising campaigns."""
    return campaigns.get_latest_campaigns(
        read_table(spark, data_dir, "api_responses")
    ).select(
        "campaign_id",
        "campaign_title",
        "campaign_state",
        "placement",
        "budget",
        "budget_type",
        "weekly_budget",
        "updated_at",
    )


def report_date_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of each campaign report row and whether it was inferred."""
    rows = campaigns.report_rows(read_table(spark, data_dir, "api_responses"))
    return rows.select("response_id", "row_no", "stat_date", "was_filled")


def campaign_report_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reports of running and paused campaigns, and return the table's main columns."""
    responses = read_table(spark, data_dir, "api_responses")
    result = campaigns.load_campaign_reports(
        responses, new_folder_path(spark, "campaign-reports")
    )
    return result.table.read().select(
        *campaigns.MERGE_SPEC.keys,
        "campaign_title",
        "campaign_state",
        "title_item",
        "view_count",
        "click_count",
        "order_count",
        "orders_money",
        "money_spent",
        "model_count",
        "models_money",
    )


def product_report_load(
    spark: SparkSession, data_dir: str, days: Days | None = None
) -> DataFrame:
    """Load the pay-per-order reports, and return the table's main columns."""
    responses = read_table(spark, data_dir, "api_responses")
    target = new_folder_path(spark, "product-reports")
    table = product_reports.load_product_reports(responses, target, days)
    return product_reports.select_main_columns(table.read())


def product_report_backfill(
    spark: SparkSession,
    data_dir: str,
    days: Days = BACKFILL_DAYS,
    days_per_step: int = 7,
) -> DataFrame:
    """Backfill the pay-per-order reports, and return the daily totals.

    Each step extends the range by ``days_per_step`` (a week by default) and resumes from the
    previous step, so an interruption loses at most one step of work.
    """
    responses = read_table(spark, data_dir, "api_responses")
    target = new_folder_path(spark, "product-reports")
    requested_days = parse_days(days)
    for start in range(0, len(requested_days), days_per_step):
        cumulative_days = requested_days[: start + days_per_step]
        result = product_reports.backfill_product_reports(
            responses, target, cumulative_days
        )
    return result.day_totals


def ad_stats_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the fetched reports into the advertising history, and label each row's outcome."""
    data = SellerData(spark, data_dir)
    target = new_folder_path(spark, "ad-history")
    product_reports.init_history_table(data["ad_stats"], target)
    return product_reports.merge_into_history(data["api_responses"], target)
