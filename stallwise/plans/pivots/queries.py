"""Predefined pivots and document queries."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stallwise.functions.formatting import NumberFormat
from stallwise.operators import pivot_layout
from stallwise.operators.columns import try_cast_columns
from stallwise.operators.formulas import Formula, with_formulas
from stallwise.operators.pivot import compute_pivot_cells, with_field_names
from stallwise.operators.pivot_spec import Metric, PivotSpec
from stallwise.plans.pivots import browse, profiles, search
from stallwise.sinks.exports import export_csv, export_lines
from stallwise.sources.tables import SellerData, read_table
from stallwise.workspace import new_folder_path

AD_FORMULAS = {
    "revenue": "orders_money + models_money + cpc_orders_money",
    "spend": "money_spent + cpc_money_spent",
    "cost_per_click": "DIV(spend, click_count)",
    "return_on_spend": "IFERROR(revenue / spend, -1)",
    "net_per_order": "(revenue - spend) / order_count",
}

# Formulas for spend that generated no orders, evaluated per document and then on the aggregates.
WASTE_ROW_FORMULAS = {
    "spend": "money_spent",
    "revenue": "orders_money + models_money",
    "idle_docs": "money_spent > 0 and order_count + model_count <= 0",
    "wasted": "IF(idle_docs, money_spent, 0)",
    "recovered": "MIN(money_spent, revenue)",
    "gap": "ABS(revenue - money_spent)",
}
WASTE_AGGREGATE_FORMULAS = {
    "loss": "MAX(spend - revenue, 0)",
    "clicks_per_mille": "IF(view_count > 0, ROUND(1000 * click_count / view_count), 0)",
    "needs_review": "idle_docs > order_count or view_count <= 0",
}
INTEGER_COLUMN_TYPES = {
    "idle_docs": "bigint",
    "clicks_per_mille": "bigint",
    "needs_review": "int",
}

# Campaign documents with impressions but low spend, from paused, finished or showcase campaigns.
LOW_SPEND_CAMPAIGN_FILTER = """{
    "ad_kind": "template",
    "$and": [{"view_count": {"$gte": 100}}, {"money_spent": {"$lt": 2000}}],
    "$or": [
        {"campaign_state": {"$in": ["PAUSED", "FINISHED"]}},
        {"campaign_title": {"$regex": "^витрина", "$options": "i"}}
    ]
}"""

CAMPAIGN_RETURNS = PivotSpec(
    rows=["campaign_title", "sku"],
    cols=["campaign_state"],
    metrics=[
        Metric("doc_id", "count", "docs"),
        Metric("money_spent", "sum", "spend"),
        Metric("revenue", "sum", "revenue"),
        Metric("click_count", "avg", "avg_clicks"),
        Metric("cost_share", "sum", "cost_share"),
    ],
    subtotals=True,
    filters={
        "ad_kind": "template",
        "$or": [
            {"campaign_state": {"$in": ["RUNNING", "PAUSED"]}},
            {"campaign_title": {"$regex": "boost", "$options": "i"}},
        ],
    },
    formulas=[
        Formula("revenue", "orders_money + models_money"),
        Formula("cost_share", "DIV(100 * money_spent, orders_money + models_money)"),
    ],
    ranges={"money_spent": (1, 5000)},
)

CAMPAIGNS_BY_STATE = PivotSpec(
    rows=["campaign_title", "sku"],
    cols=["ad_kind", "campaign_state"],
    metrics=[Metric("money_spent"), Metric("order_count")],
    subtotals=True,
)

SPEND_BY_CATEGORY = PivotSpec(
    rows=["category", "sku"],
    metrics=[
        Metric("money_spent", number_format=NumberFormat(suffix="₽")),
        Metric("sku", "count"),
    ],
    total_if_empty=True,
    filters={"ad_kind": "order"},
)

AMOUNTS_BY_REGION = PivotSpec(
    rows=["delivery_cluster", "product_id", "status"],
    metrics=[
        Metric("shipped_amount", "count", "line_count"),
        *[
            Metric("shipped_amount", agg, f"amount_{agg}")
            for agg in ("sum", "avg", "min", "max")
        ],
    ],
    subtotals=True,
    total_if_empty=True,
)

AMOUNTS_BY_PRODUCT = PivotSpec(
    rows=["product_id", "delivery_cluster"],
    metrics=[Metric("shipped_amount", "sum", "amount")],
    subtotals=True,
    total_if_empty=True,
)

# Boost campaign documents where spend is at least 25% of revenue.
COSTLY_BOOSTS = PivotSpec(
    raw=True,
    formulas=[
        Formula("revenue", "orders_money + models_money"),
        Formula("cost_share", "100 * money_spent / revenue"),
    ],
    contains={"campaign_title": "boost"},
    ranges={"cost_share": (25, None)},
    hidden=[
        "category",
        "cpc_order_count",
        "cpc_orders_money",
        "cpc_money_spent",
        "extra",
    ],
)

# Named filters for shared-sheet items and for the extra fields of advertising documents.
RECORD_SEARCH_FILTERS = """{
    "tagged": {"fields.tags": {"$all": ["加急", "易碎"], "$size": 2}},
    "resent": {"fields.item.text": "补发"},
    "textless": {"fields.item": {"$elemMatch": {"text": {"$exists": false}}}},
    "not_large": {"fields.qty": {"$not": {"$gte": 100}}},
    "no_cost": {"fields.unit_cost": null},
    "cleared": {"fields.unit_cost": {"$exists": true, "$eq": null}},
    "pending": {"$nor": [{"fields.checked": true}, {"fields.tags": "样品"}]}
}"""
AD_SEARCH_FILTERS = """{"high_bid": {"extra.Bid": {"$gte": 20}}}"""

log = logging.getLogger(__name__)


def ad_calculated_fields(
    spark: SparkSession, data_dir: str, formulas: Mapping[str, str] = AD_FORMULAS
) -> DataFrame:
    """Evaluate the formulas in order on every advertising document."""
    parsed = [Formula(name, expression) for name, expression in formulas.items()]
    calculated = with_formulas(read_table(spark, data_dir, "ad_stats"), parsed)
    return calculated.select("doc_id", *formulas)


def ad_document_query(
    spark: SparkSession,
    data_dir: str,
    filters: str = LOW_SPEND_CAMPAIGN_FILTER,
    skip: int = 10,
) -> DataFrame:
    """Return one page of the advertising documents that match a JSON filter."""
    projection = [
        "doc_id",
        "stat_date",
        "sku",
        "campaign_title",
        "money_spent",
        "placement",
    ]
    data = SellerData(spark, data_dir)
    page = browse.find_documents(
        data, "ad_stats", filters, ["doc_id"], projection, skip
    )
    return page.withColumnRenamed("placement", "placement_text")


def nested_document_search(
    spark: SparkSession,
    data_dir: str,
    record_filters: search.NamedFilters = RECORD_SEARCH_FILTERS,
    ad_filters: search.NamedFilters = AD_SEARCH_FILTERS,
) -> DataFrame:
    """Find shared-sheet items and advertising documents that match filters on nested fields."""
    data = SellerData(spark, data_dir)
    result = search.search_records(data["api_responses"], record_filters)
    export_path = export_csv(
        result.unreadable_pages, new_folder_path(spark, "unreadable-pages")
    )
    log.info("the pages that could not be searched are listed in %s", export_path)
    record_matches = result.matches.selectExpr(
        "filter_name", "response_id AS source_id", "item_no", "record_id"
    )
    ad_matches = search.search_rows(data["ad_stats"], ad_filters)
    return record_matches.union(
        ad_matches.selectExpr("filter_name", "doc_id", "0", "NULL")
    )


def campaign_spend_review(
    spark: SparkSession,
    data_dir: str,
    row_formulas: Mapping[str, str] = WASTE_ROW_FORMULAS,
    aggregate_formulas: Mapping[str, str] = WASTE_AGGREGATE_FORMULAS,
) -> DataFrame:
    """Compute wasted advertising spend by campaign and product using row and aggregate formulas."""
    campaigns = read_table(spark, data_dir, "ad_stats").filter("ad_kind = 'template'")
    rollup = browse.rollup_with_formulas(
        campaigns, ["campaign_id", "sku"], row_formulas, aggregate_formulas
    )
    return try_cast_columns(rollup, INTEGER_COLUMN_TYPES)


def ad_field_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each field of the advertising documents to help users design a pivot."""
    return browse.describe_source(SellerData(spark, data_dir), "ad_stats")


def ad_raw_view(
    spark: SparkSession, data_dir: str, spec: PivotSpec = COSTLY_BOOSTS
) -> DataFrame:
    """Return a pivot's source documents, flattened and filtered on their calculated fields."""
    return browse.run_pivot(SellerData(spark, data_dir), "ad_stats", spec)


def pivot_report(
    spark: SparkSession, data_dir: str, spec: PivotSpec | str = CAMPAIGN_RETURNS
) -> DataFrame:
    """Pivot spend and revenue by campaign and product across campaign states, with subtotals."""
    return browse.run_pivot(SellerData(spark, data_dir), "ad_stats", spec)


def order_pivot_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every aggregate of order amounts by region, product and status, with subtotals."""
    return browse.run_pivot(
        SellerData(spark, data_dir), "order_lines", AMOUNTS_BY_REGION
    )


def pivot_ranked_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products, and regions within each product, by order amount, with subtotals."""
    spec = AMOUNTS_BY_PRODUCT
    cells = compute_pivot_cells(read_table(spark, data_dir, "order_lines"), spec)
    ranked = pivot_layout.rank_by_metric(cells, spec, spec.metric_columns[0])
    return with_field_names(
        ranked.select(pivot_layout.POSITION_COLUMN, *cells.columns), spec
    )


def pivot_wide_layout(
    spark: SparkSession, data_dir: str, spec: PivotSpec = CAMPAIGNS_BY_STATE
) -> DataFrame:
    """Return an advertising pivot in wide format, with columns in order of first appearance."""
    ad_stats = read_table(spark, data_dir, "ad_stats")
    return pivot_layout.build_wide_pivot(ad_stats, spec, first_seen_by="doc_id").table()


def pivot_csv_export(
    spark: SparkSession, data_dir: str, spec: PivotSpec = SPEND_BY_CATEGORY
) -> DataFrame:
    """Export an advertising pivot as formatted, fully quoted CSV, and return its lines."""
    ad_stats = read_table(spark, data_dir, "ad_stats")
    lines = pivot_layout.build_wide_pivot(
        ad_stats, spec, pivot_layout.BINARY_COLLATION
    ).csv_lines()
    export_lines(lines, "csv_line", new_folder_path(spark, "pivot-csv"))
    return lines


def pivot_profile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply save and delete requests to a new profile store, and list its profiles newest first."""
    store = profiles.ProfileStore(spark, new_folder_path(spark, "pivot-profiles"))
    store.apply(read_table(spark, data_dir, "pivot_profiles"))
    return store.newest_first()


def saved_pivots_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every saved profile over the advertising documents, and return the written results."""
    data = SellerData(spark, data_dir)
    active_profiles = profiles.get_active_profiles(data["pivot_profiles"])
    output_path = new_folder_path(spark, "pivots")
    return profiles.run_profiles(
        active_profiles, data["ad_stats"], output_path
    ).results()
