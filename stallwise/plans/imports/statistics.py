"""Import statistics: counts of rows read, inserted and stored."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.functions.dates import day_of
from stallwise.functions.text import is_filled
from stallwise.operators.columns import quoted
from stallwise.operators.days import ALL_DAYS, DaySelection
from stallwise.operators.dedup import first_per_key
from stallwise.operators.pivot import pivot
from stallwise.operators.pivot_spec import Metric, PivotSpec
from stallwise.plans.imports.layouts import ORDERS, ExportLayout
from stallwise.plans.imports.loading import Imported, read_imported_rows
from stallwise.plans.imports.parsing import ROW_HASH_COLUMN, parse_export_files
from stallwise.plans.sales.lines import units
from stallwise.sources.files import FILE_KEY
from stallwise.workspace import checkpoint

# HyperLogLog sketches with 2^14 registers: at most 16 KB each, with a standard error of 0.8%.
SKETCH_BITS = 14


def compute_file_statistics(
    files: DataFrame,
    stored_hashes: DataFrame,
    layout: ExportLayout,
    days: DaySelection = ALL_DAYS,
) -> DataFrame:
    """Compute per-file import counts as a dry run of loading the files sequentially.

    Each new hash is attributed to the first file that contains it, which avoids a loop over files.
    """
    hash_counts = checkpoint(
        parse_export_files(files, layout, days)
        .groupBy(*FILE_KEY, F.expr("problem IS NULL AS accepted"), ROW_HASH_COLUMN)
        .agg(F.expr("count(row_no) AS copies"))
    )
    read_counts = hash_counts.groupBy(*FILE_KEY, "accepted").agg(
        F.expr("sum(copies) AS rows_read"),
        F.expr(f"sum(IF({ROW_HASH_COLUMN} IS NULL, 0, copies)) AS rows_after_filter"),
        F.expr(f"count({ROW_HASH_COLUMN}) AS unique_md5"),
    )
    insert_counts = (
        first_per_key(
            hash_counts.filter(F.isnotnull(ROW_HASH_COLUMN)),
            [ROW_HASH_COLUMN],
            FILE_KEY,
        )
        .join(
            stored_hashes.select(ROW_HASH_COLUMN).distinct(),
            ROW_HASH_COLUMN,
            "left_anti",
        )
        .groupBy(*FILE_KEY)
        .agg(F.expr("sum(copies) AS to_insert"), F.expr("count(*) AS inserted"))
    )
    file_stats = read_counts.join(insert_counts, list(FILE_KEY), "left").fillna(
        0, ["to_insert", "inserted"]
    )
    existing_count = "unique_md5 - inserted AS existing_in_db"
    return file_stats.selectExpr(
        *read_counts.columns, existing_count, "to_insert", "inserted"
    )


def compute_reload_totals(import_result: Imported, layout: ExportLayout) -> DataFrame:
    """Count, per ``day``, the rows an import read and the stored rows that came from files.

    ``name_chars`` sums item name lengths to help detect lost quotes and line breaks.
    """
    day = day_of(layout.day_column).alias("day")
    parsed = import_result.rows.filter("row_no IS NOT NULL").select(
        day, "item_name", F.lit(True).alias("is_read")
    )
    stored = read_imported_rows(import_result.table).select(
        day, F.lit(None), F.lit(False)
    )
    return (
        parsed.union(stored)
        .groupBy("day")
        .agg(
            F.expr("count_if(is_read) AS rows_read"),
            F.expr("count_if(NOT is_read) AS inserted"),
            F.expr("coalesce(sum(length(item_name)), 0) AS name_chars"),
        )
    )


def count_rows_by_selection(
    df: DataFrame, day_column: str, selections: Mapping[str, DaySelection]
) -> DataFrame:
    """Count the rows per ``day`` that match each named selection, in a single scan."""
    daily_counts = df.groupBy(day_of(day_column).alias("day")).agg(
        F.expr("count(*) AS row_count")
    )
    matching_names = [
        F.when(selection.keeps("day"), name) for name, selection in selections.items()
    ]
    return daily_counts.select(
        F.explode(F.array_compact(F.array(*matching_names))).alias("request_name"), "*"
    )


def estimate_distinct_counts(order_lines: DataFrame) -> DataFrame:
    """Count rows and estimate distinct lines and shipments, per ``load_day`` and overall.

    Only sketches are shuffled. The overall row merges the daily sketches and has a null day.
    """
    shipment_hash = F.when(is_filled("shipment_no"), F.xxhash64("shipment_no"))
    daily = order_lines.groupBy(F.expr("date(loaded_at) AS load_day")).agg(
        F.expr("count(*) AS row_count"),
        F.hll_sketch_agg(F.xxhash64(ORDERS.row_hash()), SKETCH_BITS).alias("lines"),
        F.hll_sketch_agg(shipment_hash, SKETCH_BITS).alias("shipments"),
    )
    overall = daily.selectExpr(
        "NULL",
        "coalesce(sum(row_count), 0)",
        "hll_union_agg(lines)",
        "hll_union_agg(shipments)",
    )
    return daily.union(overall).selectExpr(
        "load_day",
        "row_count",
        "hll_sketch_estimate(lines) AS distinct_lines",
        "hll_sketch_estimate(shipments) AS distinct_shipments",
    )


def aggregate_by_columns(
    order_lines: DataFrame, group_columns: Mapping[str, str], price_column: str
) -> DataFrame:
    """Compute line count, total units, and the non-null count and sum of prices per group.

    ``group_columns`` maps output names to stored columns, including those added by schema
    evolution. Nulls form their own group, and columns not yet in the table are treated as null.
    """
    missing_columns = {*group_columns.values(), price_column} - set(order_lines.columns)
    padded = order_lines.withColumns(
        dict.fromkeys(missing_columns, F.expr("string(NULL)"))
    )
    has_price = F.isnotnull(quoted(price_column)).cast("int")
    lines = padded.withColumns({"_units": units(), "_is_priced": has_price})
    metrics = [
        Metric("_units", "count", "line_count"),
        Metric("_units", "sum", "units_sum"),
        Metric("_is_priced", "sum", "priced_lines"),
        Metric(price_column, "sum", "price_sum"),
    ]
    aggregated = pivot(
        lines, PivotSpec(rows=list(group_columns.values()), metrics=metrics)
    )
    return aggregated.filter(F.col("depth") == len(group_columns)).selectExpr(
        *[
            f"nullif({quoted(column)}, '') AS {quoted(alias)}"
            for alias, column in group_columns.items()
        ],
        *(
            "line_count",
            "units_sum",
            "bigint(priced_lines) AS priced_lines",
            "price_sum",
        ),
    )
