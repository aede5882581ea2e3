"""Check the physical plans Spark would use for tables too large to broadcast."""

from __future__ import annotations

import re

import pytest
from stallwise.plans.imports.layouts import ORDERS
from stallwise.plans.imports.loading import bootstrap_table
from stallwise.plans.imports.parsing import parse_export_files
from stallwise.plans.pivots.queries import ad_document_query, order_pivot_subtotals
from stallwise.plans.sales.queries import peak_daily_sales, sales_summary, sales_windows
from stallwise.sources.tables import read_table
from tests.comparing import assert_same_rows, collect_rows


def test_sales_windows_prunes_columns_parses_once_and_shuffles_once(
    spark, small_dir, plan_of
):
    plan = plan_of(sales_windows(spark, small_dir))
    assert (
        "ReadSchema: struct<processed_at:string,product_id:string,qty:string>" in plan
    )
    assert plan.count("regexp_extract(processed_at") == 1
    assert len(re.findall(r"\) Exchange", plan)) == 1


def test_reports_prune_partitions_of_imported_table(
    spark, small_dir, plan_of, tmp_path
):
    bootstrap_table(
        read_table(spark, small_dir, "order_lines"), f"{tmp_path}/order_lines", ORDERS
    )
    peaks_df = peak_daily_sales(spark, str(tmp_path))
    (partition_filter,) = re.findall(
        r"PartitionFilters: \[stored_period.*", plan_of(peaks_df)
    )
    assert "2025-07-30" in partition_filter and "2025-07-29" not in partition_filter
    assert_same_rows(peaks_df, collect_rows(peak_daily_sales(spark, small_dir)))


def test_summary_aggregation_levels_share_single_scan(spark, small_dir, plan_of):
    summary_df = sales_summary(spark, small_dir)
    summary_df.collect()
    assert (
        plan_of(summary_df).partition("== Initial Plan ==")[0].count("Scan parquet")
        == 1
    )


def test_subtotals_use_single_scan(spark, small_dir, plan_of):
    assert plan_of(order_pivot_subtotals(spark, small_dir)).count("ReadSchema") == 1


def test_exports_are_parsed_in_jvm_without_shuffle(spark, small_dir, plan_of):
    plan = plan_of(
        parse_export_files(read_table(spark, small_dir, "export_files"), ORDERS)
    )
    assert not re.findall("Python|Exchange", plan)


def test_pagination_uses_top_k_and_predicate_pushdown(spark, small_dir, plan_of):
    plan = plan_of(ad_document_query(spark, small_dir))
    assert "TakeOrderedAndProject" in plan
    assert re.search(r"PushedFilters: \[.*\(ad_kind,template\)", plan)
