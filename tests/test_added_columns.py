"""Tests for schema evolution of imported tables and shuffle-free row hash lookups."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from stallwise.operators.evolution import get_added_columns
from stallwise.operators.membership import apply_bloom_filter
from stallwise.operators.pivot_spec import Metric, PivotSpec
from stallwise.plans.imports import loading
from stallwise.plans.imports.layouts import ORDERS
from stallwise.plans.imports.parsing import ROW_HASH_COLUMN
from stallwise.plans.imports.statistics import aggregate_by_columns
from stallwise.plans.pivots.browse import find_documents, run_pivot
from stallwise.sinks.tables import AppendTable
from stallwise.sources.tables import SellerData
from tests.building import make_delimited_file
from tests.comparing import assert_same_rows, collect_rows

KEYS = ["订单号码", "发货号码", "正在处理中", "货号"]
PRICE = "Цена, руб."


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that imports a file with given extra headers and rows into ``order_lines``."""

    def import_file(file_id, headers, *rows):
        source_dir = tmp_path / f"delivery-{file_id}"
        source_dir.mkdir(exist_ok=True)
        lines = [
            [order, "s", f"2025-09-0{order}", "code", *cells] for order, *cells in rows
        ]
        (source_dir / f"{file_id}_a.csv").write_bytes(
            make_delimited_file([[*KEYS, *headers], *lines])
        )
        return loading.import_orders(
            spark, str(source_dir), f"{tmp_path}/order_lines"
        ).table

    return import_file


def test_schema_evolves_across_imports_and_added_columns_can_be_pivoted(
    spark, deliver, table, tmp_path
):
    deliver(1, ["数量", "Load month"], [1, "2", "2025-08"], [2, "3", ""])
    initial_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("part-*")
    }
    deliver(
        2,
        [PRICE, "Load month", "品牌"],
        [1, "9", "x", "late"],
        [3, "1,5", "2025-08", "A"],
    )
    deliver(3, ["品牌", PRICE], [4, "A", "4 руб"], [5, "A", ""])
    orders_table = deliver(1, ["数量", "Load month"], [1, "2", "2025-08"])
    streamed_df = loading.to_stored_schema(
        table("order_lines", {"order_no": "6"}), ORDERS
    )
    loading.insert_new_rows(orders_table, streamed_df, ORDERS)

    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in initial_mtimes.items()
    )
    assert orders_table.read().columns[-5:] == [
        "shipped_amount",
        "Load month",
        PRICE,
        "品牌",
        ROW_HASH_COLUMN,
    ]
    assert_same_rows(
        aggregate_by_columns(
            orders_table.read(), {"month": "Load month", "brand": "品牌"}, PRICE
        ),
        [
            ("2025-08", None, 1, 2.0, 0, 0.0),
            ("2025-08", "A", 1, 0.0, 1, 1.5),
            (None, None, 2, 3.0, 0, 0.0),
            (None, "A", 2, 0.0, 1, 4.0),
        ],
    )
    data = SellerData(spark, str(tmp_path))
    expensive_df = find_documents(
        data, "order_lines", {PRICE: {"$gt": 2}}, ["order_no"], ["order_no", "品牌"]
    )
    assert collect_rows(expensive_df) == [("4", "A")]
    by_brand_df = run_pivot(
        data, "order_lines", PivotSpec(rows=["品牌"], metrics=[Metric(PRICE)])
    )
    assert_same_rows(by_brand_df, [(0, "", 5.5), (1, "", 0.0), (1, "A", 5.5)])


def test_suffixes_colliding_headers_and_keeps_raw_cells_past_column_limit(
    deliver, monkeypatch
):
    monkeypatch.setattr("stallwise.operators.evolution.MOST_ADDED_COLUMNS", 6)
    deliver(1, ["Note", "line_id", " ", "`a`.b", "commit", "Note"], [1, *"abcdef"])
    stored_df = deliver(2, ["NOTE", "_stored", "beyond"], [2, *"ghi"]).read()
    added_columns = ["Note", "line_id_2", "`a`.b", "commit_2", "NOTE_2", "_stored"]
    assert list(get_added_columns(stored_df.schema).values()) == added_columns
    actual = [
        ([row[name] for name in added_columns], row.cells[-1])
        for row in stored_df.sort("line_id").collect()
    ]
    assert actual == [([*"abde", None, None], "f"), ([None] * 4 + ["g", "h"], "i")]


@pytest.mark.parametrize(("words", "most_others"), [(2**21, 0), (200, 2_000)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, words, most_others
):
    stored_df = spark.range(100_000).select(
        "id", F.md5(F.col("id").cast("string")).alias("hash")
    )
    batch_df = spark.range(99_500, 100_500).select(
        F.md5(F.col("id").cast("string")).alias("hash")
    )
    candidate_ids = [
        row.id
        for row in apply_bloom_filter(stored_df, batch_df, "hash", words).collect()
    ]
    assert set(candidate_ids) >= set(range(99_500, 100_000))
    assert len(candidate_ids) <= 500 + most_others


def test_import_filters_stored_hashes_before_shuffle(deliver, plan_of, monkeypatch):
    deliver(1, [], [1], [2])
    plans = []
    monkeypatch.setattr(
        AppendTable, "_write", _with_plan_capture(AppendTable._write, plans, plan_of)
    )
    assert deliver(2, [], [2], [3]).read().count() == 3
    plan_lines = plans[0].splitlines()
    (scan_index,) = [
        n for n, line in enumerate(plan_lines) if "FileScan parquet [row_md5" in line
    ]
    nearest_operator = next(
        line
        for line in reversed(plan_lines[:scan_index])
        if "Exchange" in line or "Join" in line
    )
    assert "BroadcastHashJoin" in nearest_operator and "LeftSemi" in nearest_operator
    assert "InMemoryFileIndex(1 paths)" in plan_lines[scan_index]


def _with_plan_capture(write, plans, plan_of):
    def capture_and_write(table, df, metadata):
        plans.append(plan_of(df, "simple"))
        write(table, df, metadata)

    return capture_and_write
