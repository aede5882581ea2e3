"""Predefined queries on export files and the stored order table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stallwise.operators.days import DaySelection
from stallwise.operators.dedup import union_all
from stallwise.plans.imports import loading, parsing, statistics
from stallwise.plans.imports.layouts import ACCRUALS, ORDERS
from stallwise.plans.periods import IMPORT_DAYS
from stallwise.sources.files import filter_files_by_kind
from stallwise.sources.tables import SellerData, read_table
from stallwise.workspace import new_folder_path

# One example of each date selection mode, as of 2025-09-10.
DAY_SELECTIONS = {
    "listed": DaySelection(
        ["2025-08-03", "soon", "2025-08-21", "2025-08-03"],
        start="2025-07-01",
        end="2025-07-05",
    ),
    "reversed": DaySelection(
        start="2025-08-08", end="2025-08-01", days_back=2, today="2025-09-10"
    ),
    "one_sided": DaySelection(start="2025-08-01", days_back=5, today="2025-09-10"),
    "yesterday": DaySelection(days_back=1, today="2025-09-10"),
    "everything": DaySelection(),
}


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export file's matched headers and missing key columns."""
    files = read_table(spark, data_dir, "export_files")
    reports = [
        parsing.build_header_report(filter_files_by_kind(files, layout.kind), layout)
        for layout in (ORDERS, ACCRUALS)
    ]
    return union_all(reports).drop("file_name")


def orders_import_stats(
    spark: SparkSession, data_dir: str, days: DaySelection = IMPORT_DAYS
) -> DataFrame:
    """Count the rows read, in range, already stored and new for each order export file."""
    data = SellerData(spark, data_dir)
    stored_hashes = data["order_lines"].select(
        ORDERS.row_hash().alias(parsing.ROW_HASH_COLUMN)
    )
    files = filter_files_by_kind(data["export_files"], ORDERS.kind)
    return statistics.compute_file_statistics(files, stored_hashes, ORDERS, days).drop(
        "file_name"
    )


def import_date_selection(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, DaySelection] = DAY_SELECTIONS,
) -> DataFrame:
    """Count the accruals per day that match each date selection."""
    accruals = read_table(spark, data_dir, "accruals")
    counts = statistics.count_rows_by_selection(
        accruals, ACCRUALS.day_column, selections
    )
    return counts.withColumnRenamed("day", "accrual_day")


def order_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the order table and return the retained row for each hash."""
    lines = read_table(spark, data_dir, "order_lines")
    deduplicated = loading.compact_orders(lines, new_folder_path(spark, "order-table"))
    return deduplicated.select(
        parsing.ROW_HASH_COLUMN, "line_id", "copies", "status", "qty", "last_status"
    )


def approx_import_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct lines and shipments per load day. The grand total row has a null day."""
    return statistics.estimate_distinct_counts(
        read_table(spark, data_dir, "order_lines")
    )
