"""Evaluate named, user-defined filters over nested documents in a single scan of the source."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.functions.json_values import json_text
from stallwise.operators.columns import explode_with_position
from stallwise.operators.filters import build_document_filter, parse_json_settings
from stallwise.operators.nested_filters import build_nested_filter
from stallwise.sources.responses import (
    explode_entries,
    filter_responses_by_kind,
    repartition_for_explode,
    unreadable,
)

# Filters keyed by name, each a JSON string or a mapping; or one JSON string containing them all.
NamedFilters = Mapping[str, Mapping[str, Any] | str] | str


@dataclass(frozen=True)
class RecordSearchResult:
    """The matches of a search, and the pages that could not be parsed."""

    matches: DataFrame
    unreadable_pages: DataFrame


def search_records(responses: DataFrame, filters: NamedFilters) -> RecordSearchResult:
    """Search the items of all fetched shared-sheet pages, without deduplicating them.

    Each match has the ``filter_name``, the page's ``response_id`` and ``sheet``, the 1-based
    ``item_no``, the item's ``record_id`` and the full ``item``.
    """
    items = explode_entries(
        repartition_for_explode(responses, "record_page"), ["subject"]
    )
    matched_items = _explode_filter_matches(
        items, filters, lambda spec: build_nested_filter(spec, F.col("entry"))
    )
    matches = matched_items.withColumn(
        "record_id", json_text("entry", "record_id")
    ).selectExpr(
        *("filter_name", "response_id", "subject AS sheet", "row_no AS item_no"),
        *("record_id", "entry AS item"),
    )
    return RecordSearchResult(
        matches, unreadable(filter_responses_by_kind(responses, "record_page"))
    )


def search_rows(df: DataFrame, filters: NamedFilters) -> DataFrame:
    """Return each row once per matching filter, tagged with its ``filter_name``."""
    return _explode_filter_matches(
        df, filters, lambda spec: build_document_filter(spec, df.schema)
    )


def _explode_filter_matches(
    df: DataFrame,
    filters: NamedFilters,
    build_predicate: Callable[[Mapping[str, Any]], Column],
) -> DataFrame:
    match_exprs = [
        F.when(build_predicate(parse_json_settings(spec, f"the filter {name!r}")), name)
        for name, spec in parse_json_settings(filters, "the list of filters").items()
    ]
    matched_names = F.array_compact(F.array(*match_exprs).cast("array<string>"))
    return explode_with_position(df, matched_names, "_filter_no", "filter_name").drop(
        "_filter_no"
    )
