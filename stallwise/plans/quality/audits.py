"""Audit how jobs parse messy input, so that incorrect results can be traced to source values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.functions import numbers
from stallwise.functions.dates import any_day, midnight_ms, slash_day
from stallwise.functions.json_values import json_object, json_type
from stallwise.functions.keys import barcode_product_id, clean_id
from stallwise.operators.columns import named, with_computed_columns
from stallwise.operators.dedup import union_all
from stallwise.plans.catalog.products import get_product_details
from stallwise.sinks.exports import SHEET_TIMEZONE
from stallwise.sources.responses import ENTRY_ORDER
from stallwise.sources.tables import SellerData


def count_cell_values(
    data: SellerData, columns_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each distinct ``cell_text`` in the given table columns, with its ``cell_count``."""
    cell_dfs = [
        data[table].select(F.explode(F.array(*columns)).alias("cell_text"))
        for table, columns in columns_by_table.items()
    ]
    return (
        union_all(cell_dfs).groupBy("cell_text").agg(F.expr("count(*) AS cell_count"))
    )


def with_parsed_numbers(cells: DataFrame) -> DataFrame:
    """Add one column per number parser with its result for ``cell_text``."""
    parsers = {
        "loose_value": numbers.loose_number,
        "unsigned_value": numbers.unsigned_number,
        "strict_value": numbers.strict_number,
        "leading_value": numbers.leading_number,
        "whole_value": numbers.whole_number,
    }
    return cells.withColumns(
        {name: parse("cell_text") for name, parse in parsers.items()}
    )


def with_parsed_dates(cells: DataFrame, zone: str = SHEET_TIMEZONE) -> DataFrame:
    """Add the date parsed from ``cell_text``, its string key and midnight in epoch milliseconds."""
    derived_columns = {
        "key_text": slash_day("parsed_day"),
        "midnight_ms": midnight_ms("parsed_day", zone),
    }
    return with_computed_columns(cells, parsed_day=any_day("cell_text")).withColumns(
        derived_columns
    )


def audit_product_ids(data: SellerData) -> DataFrame:
    """Count rows per source by catalog match status: blank, exact, cleaned or unknown id.

    Rows are pre-aggregated by id before joining to avoid skew from popular products.
    """
    id_columns = {
        "order_lines": F.col("product_id"),
        "accruals": F.col("sku"),
        "ad_stats": F.col("sku"),
        "warehouse_stock": F.expr("string(sku)"),
        "stage_stock": barcode_product_id("fnsku"),
    }
    id_dfs = [
        data[name].select(*named(source_table=F.lit(name), id=column))
        for name, column in id_columns.items()
    ]
    id_counts = (
        union_all(id_dfs)
        .groupBy("source_table", "id")
        .count()
        .withColumn("key", clean_id("id"))
    )
    catalog_ids = get_product_details(data["products"]).selectExpr(
        "product_id AS id", "true AS is_exact"
    )
    catalog_keys = catalog_ids.select(
        *named(key=clean_id("id"), is_known=F.lit(True))
    ).distinct()
    match_status = """
        CASE WHEN key IS NULL THEN 'blank' WHEN is_exact THEN 'exact'
             WHEN is_known THEN 'cleaned' ELSE 'unknown' END"""
    joined = id_counts.join(catalog_ids, "id", "left").join(catalog_keys, "key", "left")
    count_exprs = [
        F.expr(f"sum(IF({match_status} = '{name}', count, 0)) AS {name}_rows")
        for name in ("blank", "exact", "cleaned", "unknown")
    ]
    unknown_id_count = F.expr("count(DISTINCT IF(is_known, NULL, key)) AS unknown_ids")
    sources = data.spark.range(1).select(
        F.explode(F.lit(list(id_columns))).alias("source_table")
    )
    source_counts = joined.groupBy("source_table").agg(*count_exprs, unknown_id_count)
    return sources.join(source_counts, "source_table", "left").fillna(0)


def discover_fields(entries_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    """Summarise the top-level keys of schemaless ``entry`` values and their observed types."""
    field_dfs = [
        entries.select(
            F.lit(kind).alias("kind"),
            *ENTRY_ORDER,
            F.explode(json_object("entry")).alias("field_name", "value"),
        )
        for kind, entries in entries_by_kind.items()
    ]
    grouped = union_all(field_dfs).groupBy(
        "kind", "field_name", json_type("value").alias("type")
    )
    type_stats = grouped.agg(
        *named(rows=F.count("*"), first_seen=F.min(F.struct(*ENTRY_ORDER)))
    )
    return type_stats.groupBy("kind", "field_name").agg(
        F.expr("min_by(type, first_seen) AS first_type"),
        F.expr("sum(rows) AS present_rows"),
        F.expr("sum(IF(type = 'null', rows, 0)) AS null_rows"),
        F.expr("count(*) AS type_count"),
    )
