"""Load advertising campaigns and their reports from API responses."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.functions.dates import day_of, dotted_to_iso, format_iso_date
from stallwise.functions.json_values import json_at, json_numbers, json_text
from stallwise.functions.keys import run_on_hash
from stallwise.functions.text import empty_to_null
from stallwise.operators.columns import named
from stallwise.operators.days import ALL_DAYS, DaySelection, assign_day_by_position
from stallwise.operators.dedup import last_per_key
from stallwise.operators.joins import SaltingPlan, salted_join
from stallwise.operators.merge import FieldMergeSpec, build_merge_count_aggregates
from stallwise.operators.partitions import repartition_small_scan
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

ACTIVE_STATES = ("RUNNING", "PAUSED")

# Column name to JSON key mappings for campaign text fields and numeric report fields.
CAMPAIGN_TEXT_FIELDS = {
    "campaign_title": "title",
    "campaign_state": "state",
    "object_type": "advObjectType",
    "campaign_mode": "productCampaignMode",
    "budget": "budget",
    "budget_type": "budgetType",
    "weekly_budget": "weeklyBudget",
    "start_week_day": "startWeekDay",
    "end_week_day": "endWeekDay",
    "created_at": "createdAt",
    "updated_at": "updatedAt",
}
REPORT_NUMERIC_FIELDS = {
    "view_count": "views",
    "click_count": "clicks",
    "ctr": "ctr",
    "order_count": "orders",
    "orders_money": "ordersMoney",
    "money_spent": "moneySpent",
    "avg_bid": "avgBid",
    "price": "price",
    "to_cart": "toCart",
    "model_count": "models",
    "models_money": "modelsMoney",
    "drr": "drr",
}

DETAIL_COLUMNS = (*CAMPAIGN_TEXT_FIELDS, "placement")
KEY_COLUMNS = ("campaign_id", "stat_date", "sku")
MERGE_SPEC = FieldMergeSpec(
    [*KEY_COLUMNS, "dedup_md5"],
    {"report": [*DETAIL_COLUMNS, "title_item", *REPORT_NUMERIC_FIELDS]},
)

log = logging.getLogger(__name__)


def get_latest_campaigns(responses: DataFrame) -> DataFrame:
    """Return the latest entry per campaign from list responses (bare or nested under ``list``)."""
    scalar_placement = json_text("entry", "placement")
    columns = named(
        campaign_id=empty_to_null(json_text("entry", "id", "campaignId")),
        **{name: json_text("entry", key) for name, key in CAMPAIGN_TEXT_FIELDS.items()},
        placement=F.coalesce(
            json_at("entry", "placement", "array<string>"),
            F.when(F.isnotnull(scalar_placement), F.array(scalar_placement)),
        ),
    )
    entries = explode_entries(
        filter_responses_by_kind(responses, "campaign_list")
    ).select(*columns, *ENTRY_ORDER)
    valid_entries = entries.filter("campaign_id IS NOT NULL")
    return last_per_key(valid_entries, ["campaign_id"], ENTRY_ORDER).drop(*ENTRY_ORDER)


def filter_campaigns(
    campaigns: DataFrame, ids: Sequence[str | int] = (), states: Sequence[str] = ()
) -> DataFrame:
    """Filter campaigns by ID and state. An empty sequence disables that filter."""
    if ids:
        campaigns = campaigns.filter(
            F.col("campaign_id").isin([str(campaign_id) for campaign_id in ids])
        )
    return (
        campaigns.filter(F.col("campaign_state").isin(*states)) if states else campaigns
    )


def report_rows(responses: DataFrame) -> DataFrame:
    """Explode campaign reports into one row per ``entry`` and add ``stat_date``.

    Reports are either nested under the campaign ID or at the top level. Rows are ordered by day
    but may omit the date, which is then inferred from row position and flagged as ``was_filled``.
    """
    rows = explode_entries(
        repartition_for_explode(responses, "campaign_report"),
        ["subject", "date_from", "date_to"],
    )
    reported_date = empty_to_null(json_text("entry", "date"))
    inferred_date = format_iso_date(
        assign_day_by_position(
            *map(F.col, ["row_no", "row_count", "date_from", "date_to"])
        )
    )
    return rows.withColumns(
        {
            "stat_date": F.coalesce(dotted_to_iso(reported_date), inferred_date),
            "was_filled": F.isnull(reported_date) & F.isnotnull(inferred_date),
        }
    )


def build_report_patches(responses: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Convert the given campaigns' report rows to patches for the campaign report table."""
    columns = named(
        campaign_id=F.col("subject"),
        sku=json_text("entry", "sku"),
        title_item=json_text("entry", "title", "search_query"),
        numbers=json_numbers("entry", REPORT_NUMERIC_FIELDS.values()),
    )
    rows = report_rows(responses).select(*ENTRY_ORDER, "stat_date", *columns)
    salting = SaltingPlan.measure(
        filter_responses_by_kind(responses, "campaign_report"), "subject"
    )
    enriched = salted_join(
        rows, campaigns, "campaign_id", ENTRY_ORDER, "inner", salting
    )
    values = {
        name: F.get("numbers", index)
        for index, name in enumerate(REPORT_NUMERIC_FIELDS)
    }
    return MERGE_SPEC.patches(
        enriched, ENTRY_ORDER, values | {"dedup_md5": run_on_hash(KEY_COLUMNS)}
    )


def campaign_report_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the campaign report table, which has one row per campaign, day and SKU."""
    return SnapshotTable(spark, path, day=day_of("stat_date"), grain=BY_DAY)


@dataclass(frozen=True)
class CampaignLoadResult:
    """Result of a load: the target table, the selected campaign count and the merge counts."""

    table: SnapshotTable
    selected: int
    report_rows: int
    upserted: int
    matched: int
    modified: int


def load_campaign_reports(
    responses: DataFrame,
    target: str,
    days: DaySelection = ALL_DAYS,
    campaign_ids: Sequence[str | int] = (),
    states: Sequence[str] = ACTIVE_STATES,
) -> CampaignLoadResult:
    """Upsert reports for the selected campaigns; the latest row per key overwrites all fields.

    Unreadable responses do not fail the load. They are recorded in the table's ``failures`` notes.
    """
    table = campaign_report_table(responses.sparkSession, target)
    raw_responses = repartition_small_scan(
        filter_responses_by_kind(responses, "campaign_list", "campaign_report"),
        "response_id",
    )
    parsed = checkpoint(parse_responses(raw_responses))
    campaigns = checkpoint(
        filter_campaigns(get_latest_campaigns(parsed), campaign_ids, states)
    )
    dated_patches = build_report_patches(parsed, campaigns).withColumn(
        "day", day_of("stat_date")
    )
    patches = checkpoint(dated_patches.filter(days.keeps("day")).drop("day"))
    existing = table.read_touched(patches)
    merge_counts = (
        MERGE_SPEC.effects(existing, patches)
        .agg(*build_merge_count_aggregates())
        .first()
        .asDict()
    )
    table.replace_periods(
        MERGE_SPEC.merge(existing, patches), {FAILURES: unreadable(parsed)}
    )
    result = CampaignLoadResult(table, campaigns.count(), **merge_counts)
    log.info("%s: %d campaigns selected, %s", target, result.selected, merge_counts)
    return result
