"""Row-by-row reference implementation for loading JSON API responses."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import timedelta
from decimal import Decimal
from typing import Any

from tests.by_hand.cells import md5, plain, read_stored_rows, strict

PRODUCT_METRICS = (
    "Views",
    "Clicks",
    "Orders",
    "OrdersMoney",
    "MoneySpent",
    "MoneySpentFromCPC",
)
CAMPAIGN_METRICS = (
    "views",
    "clicks",
    "orders",
    "ordersMoney",
    "moneySpent",
    "models",
    "modelsMoney",
)


def answers(data_dir: str, kind: str) -> Iterator[tuple[dict, Any]]:
    """Yield each response of the given kind with its parsed body (``None`` for invalid JSON)."""
    for response in read_stored_rows(data_dir, "api_responses", kind=kind):
        try:
            yield response, json.loads(response["body"] or "")
        except ValueError:
            yield response, None


def at(value: Any, *keys: str | None) -> Any:
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def to_compact_json(value: Any) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def text(row: Any, *keys: str) -> str | None:
    values = [at(row, key) for key in keys]
    value = next((v for v in values if v not in (None, "")), values[-1])
    return value if isinstance(value, str | None) else to_compact_json(value)


def number(value: Any) -> float | None:
    if type(value) in (int, float):
        return float(value)
    return strict(value) if isinstance(value, str) else None


def campaigns(data_dir: str) -> dict[str, dict]:
    campaigns_by_id = {}
    for _, body in answers(data_dir, "campaign_list"):
        for entry in body if isinstance(body, list) else at(body, "list") or []:
            if campaign_id := text(entry, "id", "campaignId"):
                campaigns_by_id[campaign_id] = entry
    return campaigns_by_id


def iter_campaign_rows(
    data_dir: str,
) -> Iterator[tuple[dict, int, dict, str | None, bool]]:
    """Yield ``(response, position, row, date, is_date_imputed)`` for each campaign report row."""
    for response, body in answers(data_dir, "campaign_report"):
        rows = (
            at(body, response["subject"], "report", "rows")
            or at(body, "report", "rows")
            or []
        )
        date_from, date_to = response["date_from"], response["date_to"]
        num_days = (date_to - date_from).days + 1 if date_from and date_to else 0
        imputed_dates = sorted(
            str(date_from + timedelta(n % num_days))
            for n in range(len(rows))
            if num_days > 0
        )
        for index, row in enumerate(rows):
            row_date = text(row, "date")
            if row_date and row_date.count(".") == 2 and "-" not in row_date:
                row_date = "-".join(reversed(row_date.split(".")))
            is_imputed = not row_date and bool(imputed_dates)
            yield response, index + 1, row, (
                imputed_dates[index] if is_imputed else row_date or None
            ), is_imputed


def build_campaign_report_table(data_dir: str) -> list[tuple]:
    campaigns_by_id, table = campaigns(data_dir), {}
    for response, _, row, stat_date, _ in iter_campaign_rows(data_dir):
        campaign = campaigns_by_id.get(response["subject"])
        if at(campaign, "state") in ("RUNNING", "PAUSED"):
            key = (response["subject"], stat_date, text(row, "sku"))
            attributes = (
                text(campaign, "title"),
                campaign["state"],
                text(row, "title", "search_query"),
            )
            metrics = [number(at(row, name)) for name in CAMPAIGN_METRICS]
            table[key] = (*key, md5(key, "", "None"), *attributes, *metrics)
    return list(table.values())


def iter_product_rows(data_dir: str) -> Iterator[tuple[dict, dict]]:
    for response, body in answers(data_dir, "product_report"):
        rows = at(body, "rows")
        for row in (at(body, "report", "rows") or []) if rows is None else rows:
            yield response, row


def build_product_report_table(data_dir: str) -> tuple[list[tuple], dict]:
    """Return the merged rows and the daily counts of upserted, matched and modified rows."""
    table, merge_counts = {}, defaultdict(Counter)
    for response, row in iter_product_rows(data_dir):
        if stat_day := response["date_from"]:
            key = (stat_day, text(row, "SKU", "sku"))
            existing = table.get(key)
            previous_metrics = zip(
                PRODUCT_METRICS, existing[3:] if existing else [None] * 6, strict=True
            )
            table[key] = (
                text(row, "OfferID", "offerId"),
                text(row, "Title", "title"),
                text(row, "Category", "category"),
                *[
                    number(row[name]) if name in row else value
                    for name, value in previous_metrics
                ],
            )
            merge_counts[stat_day]["matched" if existing else "upserted"] += 1
            merge_counts[stat_day]["modified"] += bool(
                existing and existing != table[key]
            )
    return [(*key, *values) for key, values in table.items()], merge_counts


def extract_texts(value: Any) -> list[str]:
    if isinstance(value, list):
        items = [
            item if isinstance(item, dict | list) else {"text": item} for item in value
        ]
        return [text(item, "text") for item in items if at(item, "text") is not None]
    if not isinstance(value, dict):
        return extract_texts([value])
    labels = extract_texts([value.get(key) for key in ("name", "title", "label")])
    return (
        extract_texts([value]) or extract_texts(value.get("value") or []) or labels[:1]
    )


def iter_record_occurrences(
    data_dir: str,
) -> Iterator[tuple[tuple[str, str], dict[str, tuple]]]:
    """Yield the key and each field's type and text values for every sheet record occurrence."""
    schemas = {
        response["subject"]: body["items"]
        for response, body in answers(data_dir, "field_schema")
        if at(body, "items") and response["subject"] is not None
    }
    for response, body in answers(data_dir, "record_page"):
        schema = schemas.get(response["subject"])
        for item in (at(body, "items") or []) if schema else []:
            names_by_id = {field["field_id"]: field["field_name"] for field in schema}
            values = {
                names_by_id.get(key, key): value
                for key, value in (item["fields"] or {}).items()
            }
            fields = {
                f["field_name"]: (f["type"], extract_texts(values.get(f["field_name"])))
                for f in schema
            }
            yield (response["subject"], item["record_id"]), fields


def iter_typed_values(data_dir: str) -> Iterator[tuple]:
    """Yield ``(sheet, record, field, type, text, number, flag)`` for each record field."""
    for key, fields in dict(reversed(list(iter_record_occurrences(data_dir)))).items():
        for name, (field_type, texts) in fields.items():
            first_text = texts[0] if texts else None
            is_boolean = field_type == 7 and first_text is not None
            bool_value = (
                first_text.strip().lower() in ("1", "true", "yes", "y", "t")
                if is_boolean
                else None
            )
            numeric_value = plain(first_text) if field_type == 2 else None
            yield (
                *key,
                name,
                field_type,
                None if field_type in (2, 7) else first_text,
                numeric_value,
                bool_value,
            )


def serialize_field_value(
    field_type: int,
    text_value: str | None,
    numeric_value: float | None,
    bool_value: bool | None,
) -> str | None:
    if numeric_value is not None:
        return format(Decimal(repr(numeric_value + 0.0)).normalize(), "f")
    if bool_value is not None:
        return to_compact_json(bool_value)
    if text_value is None or field_type == 1:
        return (
            to_compact_json([{"type": "text", "text": text_value}])
            if text_value
            else None
        )
    try:
        json.loads(text_value)
    except ValueError:
        return to_compact_json(text_value)
    return to_compact_json(text_value) if field_type == 5 else text_value


def extract_entries(response: dict, body: Any) -> list:
    """Extract the entries from a parsed response body according to the response kind."""
    candidates_by_kind = {
        "campaign_list": [at(body, "list"), body],
        "campaign_report": [
            at(body, response["subject"], "report", "rows") or None,
            at(body, "report", "rows"),
        ],
        "product_report": [at(body, "rows"), at(body, "report", "rows")],
        "stock_page": [at(body, "result", "rows")],
        "attribute_page": [at(body, "result")],
        "field_schema": [at(body, "items")],
        "record_page": [at(body, "items")],
    }
    return next(
        (
            c
            for c in candidates_by_kind.get(response["kind"], ())
            if isinstance(c, list)
        ),
        [],
    )


def expected_folder_rows(responses: list[dict]) -> list[tuple]:
    """Return one row per response entry, plus a status row for each response with no entries."""
    rows = []
    for response in responses:
        response_id = response["response_id"]
        kind = response["kind"]
        try:
            entries = extract_entries(response, json.loads(response["body"] or ""))
        except ValueError:
            rows.append((response_id, 0, kind, "unreadable", None, None))
            continue
        for entry_no, entry in enumerate(entries, 1):
            key = (
                text(entry, "record_id", "field_id", "id", "campaignId", "SKU", "sku")
                or None
            )
            values = entry.values() if isinstance(entry, dict) else ()
            rows.append(
                (
                    response_id,
                    entry_no,
                    kind,
                    "loaded",
                    key,
                    sum(v is not None for v in values),
                )
            )
        if not entries:
            rows.append((response_id, 0, kind, "no_entries", None, None))
    return rows
