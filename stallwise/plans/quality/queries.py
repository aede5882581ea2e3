"""Predefined data quality audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwise.plans.ads import campaigns, product_reports
from stallwise.plans.quality import audits
from stallwise.sources.tables import SellerData, read_table

NUMBER_COLUMNS = {
    "order_lines": ["qty", "shipped_amount"],
    "accruals": ["total"],
    "ad_stats": ["orders_money"],
}
DAY_COLUMNS = {
    "order_lines": ["processed_at"],
    "accruals": ["accepted_on"],
    "ad_stats": ["stat_date"],
}


def number_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each number parser to the distinct raw values in the main numeric columns."""
    cells = audits.count_cell_values(SellerData(spark, data_dir), NUMBER_COLUMNS)
    return audits.with_parsed_numbers(cells)


def date_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the distinct raw values in the main date columns, including epoch timestamps."""
    return audits.with_parsed_dates(
        audits.count_cell_values(SellerData(spark, data_dir), DAY_COLUMNS)
    )


def product_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per source that reports drop because their product id has no catalog match."""
    return audits.audit_product_ids(SellerData(spark, data_dir))


def report_field_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the fields and value types in fetched advertising report rows."""
    responses = read_table(spark, data_dir, "api_responses")
    return audits.discover_fields(
        {
            "campaign_report": campaigns.report_rows(responses),
            "product_report": product_reports.report_rows(responses),
        }
    )
