"""Merge daily pay-per-order reports field by field into one row per day and product.

The marketplace restates reports, and a restatement may omit metrics. A missing key preserves the
existing value; a key that is present overwrites it, even with null.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.functions.dates import day_of
from stallwise.functions.json_values import has_key, json_at, json_numbers, json_text
from stallwise.functions.keys import run_on_hash
from stallwise.functions.numbers import strict_number
from stallwise.operators.columns import require_columns, with_computed_columns
from stallwise.operators.days import Days, is_in_days, parse_days
from stallwise.operators.dedup import last_per_key
from stallwise.operators.merge import (
    ENTRY_STAMPS_TYPE,
    SET_BY_COLUMN,
    FieldMergeSpec,
    build_merge_count_aggregates,
)
from stallwise.operators.small import create_local_dataframe
from stallwise.sinks.tables import BY_DAY, SnapshotTable
from stallwise.sources.responses import (
    ENTRY_ORDER,
    FAILURES,
    explode_entries,
    filter_responses_by_kind,
    parse_responses,
    repartition_for_explode,
    unreadable,
)
from stallwise.workspace import checkpoint

# Column name to JSON key mappings. Text fields accept either of two key spellings.
TEXT_FIELDS = {
    "sku": ("SKU", "sku"),
    "offer_id": ("OfferID", "offerId"),
    "title": ("Title", "title"),
    "category": ("Category", "category"),
}
NUMERIC_FIELDS = {
    "view_count": "Views",
    "click_count": "Clicks",
    "ctr": "CTR",
    "order_count": "Orders",
    "orders_money": "OrdersMoney",
    "money_spent": "MoneySpent",
    "cpc_money_spent": "MoneySpentFromCPC",
    "bid": "Bid",
    "bid_value": "BidValue",
    "price": "Price",
    "to_cart": "ToCart",
    "drr": "DRR",
    "cpc_order_count": "ordersFromCPC",
    "cpc_orders_money": "ordersMoneyFromCPC",
}
OPTIONAL_KEYS = {**NUMERIC_FIELDS, "promotion_status": "PromotionStatus"}

MERGE_SPEC = FieldMergeSpec(
    ["stat_day", "sku", "dedup_md5"],
    {"report": ["offer_id", "title", "category", "original", "original_set_by"]}
    | {name: [name] for name in OPTIONAL_KEYS},
    by_entry="original",
)

# Fields shown in reports. A row counts as modified when any of them changes.
MAIN_FIELDS = (
    "offer_id",
    "title",
    "category",
    "view_count",
    "click_count",
    "order_count",
    "orders_money",
    "money_spent",
    "cpc_money_spent",
)

HISTORY_NUMERIC_FIELDS = ("order_count", "orders_money", "money_spent")
HISTORY_MERGE_SPEC = FieldMergeSpec(
    ["stat_day", "sku"], {"report": [], **{n: [n] for n in HISTORY_NUMERIC_FIELDS}}
)

DAY_TOTALS = "day_totals"
DAY_TOTALS_SCHEMA = """
    stat_day date, responses bigint, failed bigint,
    report_rows bigint, upserted bigint, matched bigint, modified bigint"""

log = logging.getLogger(__name__)


def filter_product_reports(
    responses: DataFrame, days: Sequence[date] | None = None
) -> DataFrame:
    """Return product report responses with a non-null date, limited to ``days`` if given."""
    date_filter = (
        F.isnotnull("date_from") if days is None else is_in_days("date_from", days)
    )
    return filter_responses_by_kind(responses, "product_report").filter(date_filter)


def report_rows(responses: DataFrame) -> DataFrame:
    """Explode each product report's ``rows`` (or else ``report.rows``) into an ``entry`` column."""
    return explode_entries(
        repartition_for_explode(responses, "product_report"), ["date_from"]
    )


def build_report_patches(
    reports: DataFrame, layout: FieldMergeSpec = MERGE_SPEC
) -> DataFrame:
    """Convert report rows to patches for a table with all or a subset of the standard columns."""
    numeric_fields = [name for name in NUMERIC_FIELDS if name in layout.groups]
    text_columns = {
        name: json_text("entry", *keys) for name, keys in TEXT_FIELDS.items()
    }
    rows = with_computed_columns(report_rows(reports), **text_columns).withColumn(
        "numbers", json_numbers("entry", map(NUMERIC_FIELDS.get, numeric_fields))
    )
    values = {
        "stat_day": F.col("date_from"),
        "dedup_md5": run_on_hash(["date_from", "sku"]),
        "promotion_status": json_text("entry", OPTIONAL_KEYS["promotion_status"]),
        "original": json_at("entry", as_type="map<string,string>"),
        "original_set_by": F.lit(None).cast(ENTRY_STAMPS_TYPE),
        **{name: F.get("numbers", index) for index, name in enumerate(numeric_fields)},
    }
    presence_flags = {
        name: has_key("entry", key) for name, key in OPTIONAL_KEYS.items()
    }
    return layout.patches(rows, ENTRY_ORDER, values, presence_flags)


def product_report_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the product report table, which has one row per day and SKU."""
    return SnapshotTable(spark, path, day="stat_day", grain=BY_DAY)


def select_main_columns(df: DataFrame) -> DataFrame:
    """Select the keys and main fields of the product report table."""
    return df.select("stat_day", "sku", *MAIN_FIELDS)


def load_product_reports(
    responses: DataFrame, target: str, days: Days | None = None
) -> SnapshotTable:
    """Upsert reports for ``days`` (all by default), recording unreadable ones in ``failures``."""
    table = product_report_table(responses.sparkSession, target)
    raw_reports = filter_product_reports(
        responses, None if days is None else parse_days(days)
    )
    reports = checkpoint(
        parse_responses(repartition_for_explode(raw_reports, "product_report"))
    )
    patches = build_report_patches(reports)
    existing = table.read_touched(
        patches, reports.withColumnRenamed("date_from", "stat_day")
    )
    table.replace_periods(
        MERGE_SPEC.merge(existing, patches), {FAILURES: unreadable(reports)}
    )
    return table


@dataclass(frozen=True)
class BackfillResult:
    """Totals for the completed days, and the day on which a failure stopped the run, if any."""

    table: SnapshotTable
    day_totals: DataFrame
    stopped_on: date | None


def backfill_product_reports(
    responses: DataFrame, target: str, days: Days, stop_on_failure: bool = False
) -> BackfillResult:
    """Load ``days`` in a single pass, skipping those completed by an earlier backfill.

    Each day's totals are committed together with its rows, so a rerun skips exactly the days
    already in the table and never double-counts them. With ``stop_on_failure``, the first day
    with an unreadable response and all later days remain pending.
    """
    spark = responses.sparkSession
    requested_days = parse_days(days)
    table = product_report_table(spark, target)

    def read_day_totals() -> DataFrame:
        return table.notes(DAY_TOTALS, DAY_TOTALS_SCHEMA).filter(
            is_in_days("stat_day", requested_days)
        )

    completed_days = {
        row.stat_day for row in read_day_totals().select("stat_day").collect()
    }
    pending_days = [day for day in requested_days if day not in completed_days]
    if not pending_days:
        return BackfillResult(table, read_day_totals(), None)

    failures = checkpoint(unreadable(filter_product_reports(responses, pending_days)))
    stopped_on = (
        failures.agg(F.min("date_from")).first()[0] if stop_on_failure else None
    )
    if stopped_on:
        log.warning(
            "%s: stopping at %s, which has an unreadable report", target, stopped_on
        )
        pending_days = [day for day in pending_days if day < stopped_on]
        failures = failures.filter(is_in_days("date_from", [stopped_on]))

    reports = filter_product_reports(responses, pending_days)
    patches = checkpoint(build_report_patches(reports))
    existing = table.read(table.periods_of(pending_days), like=patches)
    merge_counts = (
        MERGE_SPEC.effects(existing, patches, MAIN_FIELDS)
        .groupBy("stat_day")
        .agg(*build_merge_count_aggregates())
    )
    totals = (
        create_local_dataframe(spark, [(day,) for day in pending_days], "stat_day date")
        .join(_count_per_day(reports, "responses"), "stat_day", "left")
        .join(_count_per_day(failures, "failed"), "stat_day", "left")
        .join(merge_counts, "stat_day", "left")
        .fillna(0)
    )
    table.replace_periods(
        MERGE_SPEC.merge(existing, patches), {FAILURES: failures, DAY_TOTALS: totals}
    )
    return BackfillResult(table, read_day_totals(), stopped_on)


def _count_per_day(responses: DataFrame, alias: str) -> DataFrame:
    return responses.groupBy(F.expr("date_from AS stat_day")).agg(
        F.count("*").alias(alias)
    )


def init_history_table(ad_stats: DataFrame, target: str) -> SnapshotTable:
    """Initialize the history table from the latest pay-per-order document per day and SKU."""
    required_columns = [
        "doc_id",
        "ad_kind",
        "stat_date",
        "sku",
        *HISTORY_NUMERIC_FIELDS,
    ]
    documents = require_columns(ad_stats, required_columns, "ad_stats").select(
        *required_columns
    )
    order_docs = with_computed_columns(
        documents.filter("ad_kind = 'order'"), stat_day=day_of("stat_date")
    )
    latest_docs = last_per_key(
        order_docs.dropna(subset=list(HISTORY_MERGE_SPEC.keys)),
        HISTORY_MERGE_SPEC.keys,
        ["doc_id"],
    )
    metrics = {name: strict_number(name) for name in HISTORY_NUMERIC_FIELDS}
    min_entry_order = (f"{-(2**63)}L", "0")
    table = product_report_table(ad_stats.sparkSession, target)
    patches = HISTORY_MERGE_SPEC.patches(latest_docs, min_entry_order, metrics)
    table.replace_periods(HISTORY_MERGE_SPEC.merge(table.read(like=patches), patches))
    return table


def merge_into_history(responses: DataFrame, target: str) -> DataFrame:
    """Merge report rows into the history table and return all its rows with an ``outcome``.

    The outcome is inserted, updated, unchanged (a newer report had the same values) or untouched.
    """
    table = product_report_table(responses.sparkSession, target)
    reports = filter_product_reports(responses)
    patches = build_report_patches(reports, HISTORY_MERGE_SPEC).filter(
        "sku IS NOT NULL"
    )
    before_merge = table.read(like=patches)
    existing = table.read_touched(
        patches, reports.withColumnRenamed("date_from", "stat_day")
    )
    table.replace_periods(HISTORY_MERGE_SPEC.merge(existing, patches))

    metrics_expr = f"array({', '.join(HISTORY_NUMERIC_FIELDS)})"
    previous_values = before_merge.selectExpr(
        *HISTORY_MERGE_SPEC.keys,
        f"{metrics_expr} AS was",
        f"{SET_BY_COLUMN}.report AS was_set_by",
    )
    outcome_expr = f"""
        CASE WHEN was IS NULL THEN 'inserted'
             WHEN was <> {metrics_expr} THEN 'updated'
             WHEN was_set_by <> {SET_BY_COLUMN}.report THEN 'unchanged'
             ELSE 'untouched' END AS outcome"""
    joined = table.read(like=patches).join(
        previous_values, list(HISTORY_MERGE_SPEC.keys), "left"
    )
    return joined.selectExpr(
        *HISTORY_MERGE_SPEC.keys, *HISTORY_NUMERIC_FIELDS, outcome_expr
    )
