"""Build and publish the purchase plan from the buyers' shared sheets.

The sheets provide in-transit quantities and their costs. Every step is idempotent, so an
interrupted run can safely be restarted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.functions.keys import BARCODE_PREFIX
from stallwise.functions.numbers import cut
from stallwise.functions.text import is_filled
from stallwise.operators.columns import named
from stallwise.operators.days import Days
from stallwise.operators.joins import salted_join
from stallwise.plans.catalog.products import DETAIL_COLUMNS, build_catalog
from stallwise.plans.sheets.records import RECORD_KEY, load_sheets
from stallwise.plans.stock.purchases import (
    STANDARD_PURCHASES,
    PurchaseRules,
    publish_purchase_plan,
)
from stallwise.sinks.commits import require_target
from stallwise.sinks.reports import Published
from stallwise.sinks.tables import SnapshotTable
from stallwise.sources.responses import FAILURES, FAILURES_SCHEMA
from stallwise.sources.tables import SellerData
from stallwise.workspace import checkpoint

HEAD_HAUL_STAGE = "head_haul"


@dataclass(frozen=True)
class SheetFields:
    """The fields that hold a record's seller code, freight channel, quantity and cost in yuan."""

    item: str = "item"
    channel: str = "channel"
    qty: str = "qty"
    unit_cost: str = "unit_cost"


@dataclass(frozen=True)
class SheetPlan:
    """The published plan, its product catalog, and the run's failures and unmatched records."""

    plan: Published
    products: DataFrame
    failures: DataFrame
    unmatched_records: DataFrame


def plan_from_sheets(
    data: SellerData,
    days: Days,
    target: str,
    fields: SheetFields = SheetFields(),
    rules: PurchaseRules = STANDARD_PURCHASES,
) -> SheetPlan:
    """Load the sheets in ``api_responses``, write the derived tables and publish the plan.

    Each record is matched to the first catalog product whose seller code equals its item. Matched
    records replace all head-haul stock, and a product's last unit cost overrides its purchase
    cost. Each table is written to ``<target>/<name>``.
    """
    target = require_target(target)
    sheet_values = load_sheets(data["api_responses"], f"{target}/sheet_values")
    catalog = checkpoint(build_catalog(data["products"], DETAIL_COLUMNS))
    products_by_code = catalog.filter(is_filled("seller_code")).groupBy(
        F.expr("seller_code AS item")
    )
    product_lookup = products_by_code.agg(
        F.expr("min_by(product_id, record_no) AS product_id")
    )
    records = checkpoint(
        salted_join(
            _pivot_sheet_records(sheet_values.read(), fields),
            product_lookup,
            "item",
            RECORD_KEY,
        )
    )
    matched = records.filter("product_id IS NOT NULL")

    def materialize_table(name: str, df: DataFrame) -> DataFrame:
        table = SnapshotTable(data.spark, f"{target}/{name}")
        table.replace_periods(df)
        return table.read()

    updated_data = data.replacing(
        stage_stock=materialize_table(
            "stage_stock", _replace_head_haul_stock(data["stage_stock"], matched)
        ),
        products=materialize_table("products", _with_sheet_costs(catalog, matched)),
    )
    unmatched = materialize_table(
        "unmatched_records", records.filter("product_id IS NULL").drop("product_id")
    )
    plan = publish_purchase_plan(
        updated_data, days, f"{target}/stock_purchase_plan", rules
    )
    return SheetPlan(
        plan,
        updated_data["products"],
        sheet_values.notes(FAILURES, FAILURES_SCHEMA),
        unmatched,
    )


def _pivot_sheet_records(sheet_values: DataFrame, fields: SheetFields) -> DataFrame:
    def pivot_field(field_name: str, value_column: str) -> Column:
        return F.max(F.when(F.col("field_name") == field_name, F.col(value_column)))

    aggregates = named(
        item=pivot_field(fields.item, "text_value"),
        channel=pivot_field(fields.channel, "text_value"),
        qty=pivot_field(fields.qty, "number_value"),
        unit_cost=pivot_field(fields.unit_cost, "number_value"),
    )
    return sheet_values.groupBy(*RECORD_KEY).agg(*aggregates)


def _replace_head_haul_stock(stage_stock: DataFrame, records: DataFrame) -> DataFrame:
    columns = named(
        record_id=F.concat_ws("/", *RECORD_KEY),
        stage=F.lit(HEAD_HAUL_STAGE),
        fnsku=F.concat(F.lit(BARCODE_PREFIX), "product_id"),
        channel=F.col("channel"),
        qty=cut(F.col("qty")).cast("string"),
    )
    in_transit = records.select(*columns)
    return (
        stage_stock.filter(F.col("stage") != HEAD_HAUL_STAGE)
        .select(in_transit.columns)
        .union(in_transit)
    )


def _with_sheet_costs(products: DataFrame, records: DataFrame) -> DataFrame:
    last_cost_sql = "max_by(unit_cost, struct(sheet, record_id)) FILTER (WHERE unit_cost IS NOT NULL)"
    sheet_costs = records.groupBy("product_id").agg(
        F.expr("count(*) AS sheet_records"), F.expr(f"{last_cost_sql} AS unit_cost")
    )
    joined = products.join(sheet_costs, "product_id", "left").fillna(
        {"sheet_records": 0}
    )
    return joined.withColumn("cost_rmb", F.coalesce("unit_cost", "cost_rmb")).drop(
        "unit_cost"
    )
