"""End-to-end pipeline from export files and API responses to the published profit report.

Every step is idempotent, so an interrupted run can simply be restarted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from stallwise.operators.days import ALL_DAYS, Days, DaySelection
from stallwise.operators.dedup import union_all
from stallwise.plans.ads.campaigns import load_campaign_reports
from stallwise.plans.ads.product_reports import load_product_reports
from stallwise.plans.ads.totals import loaded_documents
from stallwise.plans.catalog.products import with_measured_litres
from stallwise.plans.finance.economics import STANDARD_COSTS, CostRules
from stallwise.plans.finance.operations import publish_report
from stallwise.plans.imports import loading
from stallwise.plans.imports.layouts import ACCRUALS, ORDERS
from stallwise.plans.stock.feeds import load_product_sizes, load_stock_pages
from stallwise.sinks.commits import require_target
from stallwise.sinks.reports import Published
from stallwise.sinks.tables import open_table
from stallwise.sources.files import REJECTED, REJECTED_SCHEMA, Inbox
from stallwise.sources.responses import FAILURES, FAILURES_SCHEMA
from stallwise.sources.tables import SellerData
from stallwise.workspace import checkpoint, run_concurrently

EXPORT_LAYOUTS = {"order_lines": ORDERS, "accruals": ACCRUALS}
RESPONSE_LOADERS = {
    "campaign_reports": load_campaign_reports,
    "product_reports": load_product_reports,
    "warehouse_stock": load_stock_pages,
    "product_sizes": load_product_sizes,
}


@dataclass(frozen=True)
class FeedRunResult:
    """Result of a pipeline run: the published report, rejected files and unreadable responses."""

    report: Published
    rejected_files: DataFrame
    unreadable_responses: DataFrame


def with_loaded_tables(data: SellerData, base_dir: str) -> SellerData:
    """Return ``data`` with its tables overridden by any loaded into ``<base_dir>/<table>``.

    If both report tables exist, they replace ``ad_stats``. Fetched sizes replace catalog volumes.
    """
    tables = {
        name: open_table(data.spark, f"{base_dir}/{name}")
        for name in (*EXPORT_LAYOUTS, *RESPONSE_LOADERS)
    }
    overrides = {
        name: table.read_with_periods()
        for name, table in tables.items()
        if table.exists()
    }
    if {"campaign_reports", "product_reports"} <= set(overrides):
        overrides["ad_stats"] = loaded_documents(
            overrides["campaign_reports"], overrides["product_reports"]
        )
    if "product_sizes" in overrides:
        catalog = with_measured_litres(data["products"], overrides["product_sizes"])
        overrides["products"] = checkpoint(catalog)
    return data.replacing(**overrides)


def load_and_report(
    data: SellerData,
    orders_dir: str,
    accruals_dir: str,
    days: Days,
    target: str,
    import_days: DaySelection = ALL_DAYS,
    rules: CostRules = STANDARD_COSTS,
) -> FeedRunResult:
    """Load the exports and ``api_responses`` into ``<target>/<table>``, then publish the report.

    The order and accrual tables are bootstrapped from ``data``. The report is written to
    ``<target>/operations_report``. Each load writes to its own table, so they run concurrently.
    """
    spark, target = data.spark, require_target(target)

    def load_exports(name: str, source: str) -> None:
        loading.bootstrap_table(data[name], f"{target}/{name}", EXPORT_LAYOUTS[name])
        loading.import_inbox(
            Inbox(spark, source), f"{target}/{name}", EXPORT_LAYOUTS[name], import_days
        )

    sources = zip(EXPORT_LAYOUTS, (orders_dir, accruals_dir), strict=True)
    tasks = [partial(load_exports, name, source) for name, source in sources]
    tasks += [
        partial(loader, data["api_responses"], f"{target}/{n}")
        for n, loader in RESPONSE_LOADERS.items()
    ]
    run_concurrently(spark, tasks)

    def read_notes(tables: dict, note_name: str, schema: str) -> DataFrame:
        return union_all(
            [
                open_table(spark, f"{target}/{n}").notes(note_name, schema)
                for n in tables
            ]
        )

    loaded_data = with_loaded_tables(data, target)
    return FeedRunResult(
        publish_report(loaded_data, days, f"{target}/operations_report", rules),
        read_notes(EXPORT_LAYOUTS, REJECTED, REJECTED_SCHEMA),
        read_notes(RESPONSE_LOADERS, FAILURES, FAILURES_SCHEMA),
    )
