"""Tests for loading API responses: filters, counts, failures, idempotency and round trips."""

from __future__ import annotations

import json
from datetime import date

import pytest
from stallwise.operators.days import DaySelection, day_range
from stallwise.plans.ads import campaigns, product_reports
from stallwise.plans.stock.feeds import load_stock_pages
from stallwise.sources.responses import FAILURES, FAILURES_SCHEMA
from stallwise.sources.tables import read_table
from tests.comparing import assert_same_rows, collect_rows

DAYS = day_range("2025-09-01", "2025-09-04")

# Synthetic response body, truncated after its first row.
TRUNCATED_JSON = '{"rows":[{"SKU":"lost"}],"items":[{"record_id":"lost"}],"report":{"rows":[{"sku":"lost"}'


def answer(kind, body, day=DAYS[0], subject=None):
    return {
        "kind": kind,
        "body": body,
        "date_from": day,
        "date_to": day,
        "subject": subject,
    }


def failures(table):
    return dict(
        table.notes(FAILURES, FAILURES_SCHEMA).select("response_id", "reason").collect()
    )


def test_campaign_load_applies_filters_and_counts_upserts_across_reruns(
    table, tmp_path
):
    campaign_list = [
        {"id": 1, "state": "RUNNING", "budget": "5"},
        {"id": 2, "state": "FINISHED"},
    ]
    rows = [
        {"sku": 7, "views": "1"},
        {"sku": "7", "views": 1},
        {"sku": 7, "drr": "2,5"},
    ]
    responses_df = table(
        "api_responses",
        answer("campaign_list", campaign_list),
        answer("campaign_report", {"report": {"rows": rows}}, subject="1"),
        answer("campaign_report", {"report": {"rows": rows}}, DAYS[1], subject="1"),
        answer("campaign_report", {"report": {"rows": rows[:1]}}, subject="2"),
        answer("campaign_report", TRUNCATED_JSON, subject="1"),
    )

    def load_and_get_counts(**filters):
        result = campaigns.load_campaign_reports(
            responses_df, tmp_path, DaySelection(DAYS[0]), **filters
        )
        return result.selected, result.upserted, result.matched, result.modified

    assert load_and_get_counts() == (1, 1, 2, 1)
    assert load_and_get_counts() == (1, 0, 3, 0)
    assert load_and_get_counts(campaign_ids=[2], states=()) == (1, 1, 0, 0)
    report_table = campaigns.campaign_report_table(responses_df.sparkSession, tmp_path)
    actual_df = report_table.read().select("campaign_id", "budget", "view_count", "drr")
    assert_same_rows(actual_df, [("1", "5", None, 2.5), ("2", None, 1.0, None)])
    assert failures(report_table) == {5: "not valid JSON"}


def test_product_report_upsert_preserves_omitted_metrics_and_raw_fields(
    table, tmp_path
):
    responses_df = table(
        "api_responses",
        answer(
            "product_report",
            {"rows": [{"SKU": "1", "Views": 5, "Bid": 2, "Clicks": 1}]},
        ),
        answer(
            "product_report",
            {"report": {"rows": [{"sku": 1, "Clicks": None, "New": "x"}]}},
        ),
        answer("product_report", None),
        answer("product_report", {"rows": [{"SKU": "other day"}]}, DAYS[1]),
    )
    for _ in range(2):
        report_table = product_reports.load_product_reports(
            responses_df, tmp_path, DAYS[0]
        )
        actual_df = report_table.read().select(
            "view_count", "bid", "click_count", "original"
        )
        raw_fields = {
            "SKU": "1",
            "Views": "5",
            "Bid": "2",
            "sku": "1",
            "Clicks": None,
            "New": "x",
        }
        assert collect_rows(actual_df) == [(5.0, 2.0, None, raw_fields)]
    assert failures(report_table) == {3: "no body"}


def test_late_report_rewrites_one_partition_and_preserves_newer_fields(table, tmp_path):
    def make_report(response_id, day=DAYS[0], **fields):
        body = {"rows": [{"SKU": "1", **fields}]}
        return answer("product_report", body, day) | {"response_id": response_id}

    initial_batch = [
        make_report(1, a="old", b="old"),
        make_report(5, a="newest"),
        make_report(6, DAYS[1]),
    ]
    for batch in (initial_batch, [make_report(3, a="late", b="late")]):
        report_table = product_reports.load_product_reports(
            table("api_responses", *batch), tmp_path
        )
    assert report_table.read([str(DAYS[0])]).first().original == {
        "SKU": "1",
        "a": "newest",
        "b": "late",
    }
    (rewritten_file,) = tmp_path.glob("commit=0000000002/stored_period=*/*.parquet")
    assert rewritten_file.parent.name == f"stored_period={DAYS[0]}"


def test_duplicate_json_key_is_accepted_and_trailing_text_is_rejected(table, tmp_path):
    valid_json = '{"rows":[{"SKU":"lost"}]}'
    bodies = [
        '{"rows":[{"SKU":"1","Views":1,"Views":2}]}',
        f'{valid_json}{{"ro',
        f"{valid_json},1",
        f"{valid_json}]",
    ]
    responses_df = table(
        "api_responses",
        *[answer("product_report", body) for body in (*bodies, "null", "")],
    )
    report_table = product_reports.load_product_reports(responses_df, tmp_path)
    assert collect_rows(report_table.read().select("sku", "view_count")) == [("1", 2.0)]
    assert failures(report_table) == dict.fromkeys([2, 3, 4, 6], "not valid JSON")


def test_backfill_stops_on_failure_and_resumes_without_double_counting(table, tmp_path):
    report = {"rows": [{"SKU": "1", "Views": 1}, {"SKU": "1", "Views": 2}]}
    valid_responses = [answer("product_report", report, day) for day in DAYS[:3]]
    responses_df = table(
        "api_responses",
        *valid_responses,
        answer("product_report", TRUNCATED_JSON, DAYS[1]),
    )
    expected = [
        (day, 1 + num_failed, num_failed, 2, 1, 1, 1)
        for day, num_failed in zip(DAYS, (0, 1, 0), strict=False)
    ]
    expected.append((DAYS[3], 0, 0, 0, 0, 0, 0))

    stopped_run = product_reports.backfill_product_reports(
        responses_df, tmp_path, DAYS, stop_on_failure=True
    )
    assert stopped_run.stopped_on == DAYS[1] and failures(stopped_run.table) == {
        4: "not valid JSON"
    }
    assert_same_rows(stopped_run.day_totals, expected[:1])

    product_reports.backfill_product_reports(responses_df, tmp_path, DAYS)
    (tmp_path / "commit=0000000002" / "_SUCCESS").unlink()
    for _ in range(2):
        resumed_run = product_reports.backfill_product_reports(
            responses_df, tmp_path, DAYS
        )
        assert_same_rows(resumed_run.day_totals, expected)
    assert resumed_run.table.read().count() == 3


def test_merge_into_history_is_idempotent(table, tmp_path):
    record = {"ad_kind": "order", "sku": "1", "order_count": "2", "money_spent": "9"}
    history_df = table(
        "ad_stats",
        {"stat_date": "2025/9/1", **record},
        {"stat_date": "2025-07-01", **record},
    )
    responses_df = table(
        "api_responses", answer("product_report", {"rows": [{"SKU": 1, "Orders": 3}]})
    )
    product_reports.init_history_table(history_df, tmp_path)
    expected = [(DAYS[0], "1", 3.0, None, 9.0), (date(2025, 7, 1), "1", 2.0, None, 9.0)]
    for expected_outcomes in ({"updated", "untouched"}, {"untouched"}):
        merged_df = product_reports.merge_into_history(responses_df, tmp_path)
        assert_same_rows(merged_df.drop("outcome"), expected)
        assert {row.outcome for row in merged_df.collect()} == expected_outcomes


def test_stock_load_is_idempotent_and_records_malformed_pages(table, tmp_path):
    page = {
        "result": {
            "rows": [{"sku": "5", "promised_amount": "2"}, {"promised_amount": 1}]
        }
    }
    responses_df = table(
        "api_responses",
        answer("stock_page", page),
        answer("stock_page", TRUNCATED_JSON),
    )
    for _ in range(2):
        stock_table = load_stock_pages(responses_df, f"{tmp_path}/warehouse_stock")
    stock_df = read_table(responses_df.sparkSession, str(tmp_path), "warehouse_stock")
    assert collect_rows(stock_df.select("sku", "promised_amount")) == [(5, 2)]
    assert failures(stock_table) == {2: "not valid JSON"}


RECORD = {
    "id_name": [{"text": 'ё"'}, "b"],
    "qty": " 2.50",
    "tags": ["x", "y"],
    "due": 17,
    "ok": "Yes",
}
