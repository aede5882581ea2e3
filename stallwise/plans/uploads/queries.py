"""Predefined queries on the uploads in ``export_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwise.operators.days import Day, parse_day
from stallwise.operators.pivot import pivot
from stallwise.operators.pivot_spec import Metric, PivotSpec
from stallwise.plans.sales.lines import CANCELLED_STATUS
from stallwise.plans.uploads import cells, formats
from stallwise.sources.files import filter_files_by_kind
from stallwise.sources.tables import SellerData, read_table
from stallwise.sources.views import run_sql

# Grouping by file first lets one pivot cover all uploads; its subtotals are the per-file totals.
CATEGORY_PIVOT = PivotSpec(
    rows=["file_id", "category"],
    metrics=[
        Metric("category", "count", "row_count"),
        Metric("units", "sum", "units_sum"),
        Metric("amount", "sum", "amount_sum"),
        Metric("amount", "avg", "amount_avg"),
        Metric("amount", "max", "amount_max"),
    ],
    subtotals=True,
    filters={"units": {"$gte": 2}},
)

# A user-written query. Both sides are aggregated before the join to avoid row fan-out.
LISTED_VS_PAID_SQL = f"""
WITH listed AS (
    SELECT file_id, coalesce(category, '') AS category, count(*) AS listed_rows,
           sum(leading_number(units)) AS listed_units, sum(loose_number(amount)) AS listed_amount
    FROM weekly_lists
    GROUP BY ALL
), catalog AS (
    SELECT product_id, min_by(category, record_no) AS category
    FROM products
    WHERE is_filled(product_id)
    GROUP BY product_id
), sold_products AS (
    SELECT product_id, sum(plain_number(qty)) AS units, sum(unsigned_number(shipped_amount)) AS paid
    FROM order_lines
    WHERE day_of(processed_at) BETWEEN :first_day AND :last_day
      AND trimmed(status) IS DISTINCT FROM '{CANCELLED_STATUS}'
    GROUP BY product_id
), sold AS (
    SELECT category, sum(units) AS units, sum(paid) AS paid
    FROM sold_products JOIN catalog USING (product_id)
    WHERE category <> ''
    GROUP BY category
)
SELECT file_id, category, listed_rows, listed_units, listed_amount,
       coalesce(units, 0) AS sold_units, coalesce(paid, 0) AS sold_amount,
       DIV(DIV(listed_amount, listed_units), DIV(paid, units)) AS price_ratio
FROM listed LEFT JOIN sold USING (category)
"""


def upload_format_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the encoding and separator of each uploaded text file."""
    detected_df = formats.with_detected_format(
        formats.filter_text_uploads(_read_uploads(spark, data_dir))
    )
    return detected_df.select(
        "file_id", "encoding_name", "separator_name", "best_score"
    )


def upload_separator_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well each upload splits into columns, using a fallback separator if needed."""
    return formats.find_valid_separators(_read_uploads(spark, data_dir)).drop(
        "file_name"
    )


def upload_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which columns of each upload are numeric and report the data lost by casting them."""
    parsed_uploads = cells.parse_uploads(_read_uploads(spark, data_dir))
    return cells.infer_column_types(cells.explode_cells(parsed_uploads)).drop(
        "file_name"
    )


def upload_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each upload's rows with at least two units, by category and in total."""
    parsed_uploads = cells.parse_uploads(_read_uploads(spark, data_dir))
    rows_df = cells.select_named_columns(
        parsed_uploads, ["category", "units", "amount"]
    )
    metric_columns = [metric.label for metric in CATEGORY_PIVOT.metrics]
    return (
        pivot(rows_df, CATEGORY_PIVOT)
        .filter("depth > 0")
        .selectExpr(
            "bigint(file_id) AS file_id",
            "depth = 1 AS is_total",
            "category",
            *metric_columns,
        )
    )


def upload_sql_report(
    spark: SparkSession,
    data_dir: str,
    first_day: Day = "2025-09-01",
    last_day: Day = "2025-09-14",
) -> DataFrame:
    """Compare listed and paid prices per upload and category in a single SQL query."""
    seller_data = SellerData(spark, data_dir)
    parsed_uploads = cells.parse_uploads(_read_uploads(spark, data_dir))
    seller_data.register(
        "weekly_lists",
        cells.select_named_columns(parsed_uploads, ["category", "units", "amount"]),
    )
    query_params = {"first_day": parse_day(first_day), "last_day": parse_day(last_day)}
    return run_sql(seller_data, LISTED_VS_PAID_SQL, query_params)


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_files_by_kind(read_table(spark, data_dir, "export_files"), "upload")
