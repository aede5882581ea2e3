"""Parse and load paginated API responses for warehouse stock and product sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.functions.json_values import json_at
from stallwise.functions.keys import warehouse_key
from stallwise.functions.numbers import null_to_zero
from stallwise.functions.text import null_to_empty
from stallwise.operators.columns import with_computed_columns, fill_missing_with_zero
from stallwise.operators.dedup import last_per_key
from stallwise.operators.joins import full_outer_join
from stallwise.plans.catalog.products import SIZE_COLUMNS, volume_litres
from stallwise.plans.stock.levels import marketplace_stock_aggregates
from stallwise.sinks.tables import SnapshotTable
from stallwise.sources.responses import (
    ENTRY_ORDER,
    FAILURES,
    explode_entries,
    filter_responses_by_kind,
    parse_responses,
    unreadable,
)
from stallwise.workspace import checkpoint

STOCK_ROW_SCHEMA = """struct<
    sku: bigint, warehouse_name: string, item_code: string,
    promised_amount: int, free_to_sell_amount: int, reserved_amount: int>"""

SIZE_ROW_SCHEMA = """struct<
    sku: bigint, offer_id: string, depth: bigint, width: bigint, height: bigint,
    weight: bigint, dimension_unit: string, weight_unit: string>"""


def stock_rows(responses: DataFrame) -> DataFrame:
    """Parse all stock pages into rows with the ``warehouse_stock`` schema, keeping duplicates."""
    return _parse_typed_entries(responses, "stock_page", STOCK_ROW_SCHEMA)


def load_stock_pages(responses: DataFrame, target: str) -> SnapshotTable:
    """Overwrite the stock snapshot with the parsed rows and record unreadable pages as failures."""
    table = SnapshotTable(responses.sparkSession, target)
    pages = checkpoint(
        parse_responses(filter_responses_by_kind(responses, "stock_page"))
    )
    table.replace_periods(stock_rows(pages), {FAILURES: unreadable(pages)})
    return table


def diff_stock_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two stock snapshots by SKU and warehouse, with the change type in ``outcome``."""

    def aggregate_snapshot(snapshot: DataFrame, prefix: str) -> DataFrame:
        warehouse = null_to_empty(warehouse_key("warehouse_name"))
        totals = snapshot.groupBy("sku", warehouse).agg(*marketplace_stock_aggregates())
        return totals.toDF("sku", "warehouse", f"{prefix}_shelf", f"{prefix}_inbound")

    qty_columns = ["old_shelf", "new_shelf", "old_inbound", "new_inbound"]
    joined = full_outer_join(
        aggregate_snapshot(old, "old"),
        aggregate_snapshot(new, "new"),
        ["sku", "warehouse"],
        "_new",
    )
    outcome_sql = """
        CASE WHEN sku IS NULL THEN 'added' WHEN sku_new IS NULL THEN 'removed'
             WHEN old_shelf = new_shelf AND old_inbound = new_inbound THEN 'same'
             ELSE 'changed' END AS outcome"""
    return fill_missing_with_zero(
        joined, dict.fromkeys(qty_columns, "bigint")
    ).selectExpr(
        "sku AS old_sku",
        "warehouse AS old_warehouse",
        "sku_new AS new_sku",
        "warehouse_new AS new_warehouse",
        *qty_columns,
        outcome_sql,
    )


def sum_stock_by_sku(stock: DataFrame) -> DataFrame:
    """Aggregate stock rows by ``sku``."""
    return stock.groupBy("sku").agg(
        F.expr("count(*) AS stock_rows"),
        F.expr("count(DISTINCT warehouse_name) AS warehouses"),
        *marketplace_stock_aggregates(),
        null_to_zero(F.sum("reserved_amount")).alias("reserved_qty"),
    )


def product_sizes(responses: DataFrame) -> DataFrame:
    """Return the latest size and weight of each ``sku``, with its shipping volume in ``litres``."""
    sizes = _parse_typed_entries(responses, "attribute_page", SIZE_ROW_SCHEMA)
    return (
        last_per_key(sizes, ["sku"], ENTRY_ORDER)
        .drop(*ENTRY_ORDER)
        .withColumnsRenamed(
            {column.removesuffix("_mm"): column for column in SIZE_COLUMNS}
        )
        .fillna(0, list(SIZE_COLUMNS))
        .withColumn("litres", volume_litres())
    )


def load_product_sizes(responses: DataFrame, target: str) -> SnapshotTable:
    """Write the latest product sizes to a table and record unreadable pages as failures."""
    table = SnapshotTable(responses.sparkSession, target)
    pages = checkpoint(
        parse_responses(filter_responses_by_kind(responses, "attribute_page"))
    )
    table.replace_periods(product_sizes(pages), {FAILURES: unreadable(pages)})
    return table


def _parse_typed_entries(responses: DataFrame, kind: str, row_schema: str) -> DataFrame:
    entries = explode_entries(filter_responses_by_kind(responses, kind))
    parsed = with_computed_columns(entries, entry=json_at("entry", as_type=row_schema))
    return parsed.select("entry.*", *ENTRY_ORDER).filter("sku IS NOT NULL")
