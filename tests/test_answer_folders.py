"""Tests for loading saved JSON responses. All responses, including truncated ones, are synthetic."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from stallwise.plans.ads.campaigns import load_campaign_reports
from stallwise.plans.ads.product_reports import (
    load_product_reports,
    select_main_columns,
)
from stallwise.plans.answers import loading
from stallwise.plans.answers.loading import load_responses
from stallwise.plans.stock.feeds import load_stock_pages
from stallwise.sources.responses import parse_responses, read_saved_responses
from stallwise.sources.tables import read_table
from tests.building import write_responses
from tests.by_hand import answers
from tests.by_hand.cells import read_stored_rows
from tests.comparing import assert_same_rows, collect_rows


def make_response_page(response_id, *items, kind="record_page"):
    return {
        "response_id": response_id,
        "kind": kind,
        "subject": None,
        "body": json.dumps({"items": items}),
    }


def test_load_accounts_for_every_input_file(spark, rough_dir, inbox, tmp_path):
    edge_cases = [
        make_response_page(10**6, None, 7, {"id": "", "sku": 0, "ID": "x", "a": None}),
        make_response_page(10**6 + 1, {"id": 1}, kind="unheard of"),
        make_response_page(10**6 + 2, {"id": 1})
        | {"subject": "a/b %20+é", "date_from": date(2025, 9, 1)},
    ]
    responses = [*read_stored_rows(rough_dir, "api_responses"), *edge_cases]
    store = load_responses(
        spark, write_responses(inbox, responses), f"{tmp_path}/tables"
    )
    assert_same_rows(store.account(), answers.expected_folder_rows(responses))
    assert {row.reason for row in store.unreadable_files().collect()} == {
        "no body",
        "not valid JSON",
    }
    row_with_metadata = (
        store.table("record_page").read().filter(f"response_id = {10**6 + 2}").first()
    )
    assert (row_with_metadata.subject, row_with_metadata.date_from) == (
        "a/b %20+é",
        date(2025, 9, 1),
    )


@pytest.mark.parametrize("named_files", [100, 0], ids=["by name", "by join"])
def test_reloads_do_not_drop_or_duplicate_rows(
    spark, inbox, tmp_path, monkeypatch, named_files
):
    monkeypatch.setattr(loading, "MOST_NAMED_FILES", named_files)
    truncated = make_response_page(2, {"id": "b"}) | {"body": '{"items":[{"id":"b"},'}
    source = write_responses(
        inbox, [make_response_page(1, {"id": "a"}, {"id": "a"}), truncated]
    )
    target = tmp_path / "t"
    load_responses(spark, source, str(target))
    # Simulate a failure just before the load commits its file manifest.
    next(target.glob("files/commit=*/_SUCCESS")).unlink()
    assert collect_rows(
        load_responses(spark, source, str(target))
        .unreadable_files()
        .select("response_id")
    ) == [(2,)]

    write_responses(inbox, [make_response_page(2, {"id": "b", "ID": 5, "entry": [1]})])
    store = load_responses(spark, source, str(target))
    stored_df = (
        store.table("record_page")
        .read()
        .select("response_id", "entry_no", "id", "ID_2", "entry_2")
    )
    expected = [
        (1, 1, "a", None, None),
        (1, 2, "a", None, None),
        (2, 1, "b", "5", "[1]"),
    ]
    assert_same_rows(stored_df, expected)
    assert store.unreadable_files().isEmpty() and store.readable_files().count() == 2


def test_large_and_small_bodies_parse_identically(spark, table, rough_dir, monkeypatch):
    valid_body = '{"rows":[{"SKU":"1"},null]}'
    bodies = [
        valid_body + suffix for suffix in ("", "}", ",1", ',"a":1', "x", valid_body)
    ]
    bodies += [
        "{'rows':[]}",
        '{"rows":[NaN]}',
        '{"rows":5,"report":{"rows":[1]}}',
        "7",
        "[[]]",
    ]
    edge_cases = [
        {"response_id": -n, "kind": "product_report", "body": b}
        for n, b in enumerate(bodies)
    ]
    responses_df = read_table(spark, rough_dir, "api_responses").union(
        table("api_responses", *edge_cases)
    )

    def collect_parsed_rows():
        return collect_rows(
            parse_responses(responses_df).select(
                "response_id", F.to_json("items"), "reason"
            )
        )

    small_body_rows = collect_parsed_rows()
    monkeypatch.setattr("stallwise.sources.responses.LARGE_BYTES", 0)
    assert_same_rows(collect_parsed_rows(), small_body_rows)


def test_loads_page_exceeding_variant_size_limit(spark, inbox, tmp_path):
    row = json.dumps({"sku": 7, "free_to_sell_amount": 2, "item_code": "a" * 10_000})
    body = f'{{"result": {{"rows": [{",".join([row] * 13_500)}]}}}}'
    assert len(body) > 128 * 2**20
    source_dir = write_responses(
        inbox, [{"response_id": 1, "kind": "stock_page", "body": body}]
    )
    stock_df = load_stock_pages(
        read_saved_responses(spark, source_dir), f"{tmp_path}/stock"
    ).read()
    assert collect_rows(stock_df.groupBy("sku").sum("free_to_sell_amount")) == [
        (7, 27_000)
    ]


def test_kind_filter_prunes_other_files(spark, inbox, plan_of):
    source_dir = write_responses(
        inbox,
        [
            make_response_page(1, {}),
            make_response_page(2, "long" * 50, kind="field_schema"),
        ],
    )
    pages_df = parse_responses(
        read_saved_responses(spark, source_dir).filter("kind = 'record_page'")
    )
    # Spark raises an error if it reads any file larger than this limit.
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", "100")
    try:
        assert collect_rows(pages_df.selectExpr("size(items)")) == [(1,)]
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert "Python" not in plan_of(pages_df)
