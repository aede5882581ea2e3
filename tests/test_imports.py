"""Tests for directory imports. All input files, including the corrupt ones, are synthetic."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest

from stallwise.operators.days import DaySelection
from stallwise.operators.evolution import get_added_columns
from stallwise.plans.imports import loading
from stallwise.plans.imports.layouts import ACCRUALS, ORDERS
from stallwise.plans.imports.parsing import ROW_HASH_COLUMN, parse_inbox
from stallwise.plans.periods import IMPORT_DAYS
from stallwise.plans.sales.queries import sales_windows
from stallwise.sinks.tables import InsertCounts
from stallwise.sources.files import HIDDEN, REJECTED, REJECTED_SCHEMA, TOO_LARGE, Inbox
from stallwise.sources.tables import read_table
from tests.building import make_delimited_file, workbook, write_files
from tests.by_hand import files
from tests.by_hand.cells import read_stored_rows
from tests.comparing import assert_same_rows, collect_rows

HEADER = ["订单号码", "发货号码", "正在处理中", "货号", "商品名称"]


def line(number, name="", day="2025-09-02"):
    return [f"o{number}", f"s{number}", day, "code", name]


@pytest.mark.parametrize(
    ("layout", "stored", "run"),
    [
        (ORDERS, "order_lines", loading.import_orders),
        (ACCRUALS, "accruals", loading.import_accruals),
    ],
    ids=["orders", "accruals"],
)
def test_import_matches_sequential_reference(
    spark, rough_dir, inbox, tmp_path, layout, stored, run
):
    write_files(inbox, read_stored_rows(rough_dir, "export_files", kind=layout.kind))
    before_df = read_table(spark, rough_dir, stored)
    target_path = f"{tmp_path}/table"
    loading.bootstrap_table(before_df, target_path, layout)
    result = run(spark, str(inbox), target_path, IMPORT_DAYS)

    expected_inserts, file_stats = files.import_exports(rough_dir, layout, stored)
    inserted_df = loading.read_imported_rows(result.table)
    assert_same_rows(
        inserted_df.select(ROW_HASH_COLUMN, "file_id", *layout.aliases),
        expected_inserts,
    )
    assert_same_rows(
        result.rejected.select("file_id"), [row[:1] for row in file_stats if not row[1]]
    )
    assert result.counts.rows_read == sum(row[2] for row in file_stats)
    assert result.counts.inserted == len(expected_inserts)

    assert run(spark, str(inbox), target_path, IMPORT_DAYS).counts.inserted == 0
    after_df = result.table.read()
    assert_same_rows(
        after_df.filter("file_id IS NULL").select(before_df.columns),
        collect_rows(before_df),
    )
    assert after_df.select(
        layout.id_column
    ).distinct().count() == before_df.count() + len(expected_inserts)
    trailing_columns = [
        *layout.aliases,
        *get_added_columns(after_df.schema).values(),
        ROW_HASH_COLUMN,
    ]
    assert after_df.columns[-len(trailing_columns) :] == trailing_columns


def test_rejected_files_are_recorded_with_reason(spark, inbox, tmp_path):
    contents = {
        "good.csv": make_delimited_file(
            [HEADER, line(1), line(1, "repeat"), line(2, day="2025-01-01")]
        ),
        "header only.csv": make_delimited_file([HEADER]),
        "empty.csv": b"",
        "narrow.csv": make_delimited_file([HEADER[1:3], ["s", "2025-09-02"]]),
        "legacy.csv": make_delimited_file([HEADER], encoding="gbk"),
        "cut.csv": make_delimited_file([HEADER, line(3), line(4, "a;b")])[:-4],
        "_b.csv": make_delimited_file([HEADER, line(5)]),
        "_SUCCESS": b"",
    }
    for name, data in contents.items():
        (inbox / name).write_bytes(data)
    result = loading.import_orders(
        spark, str(inbox), f"{tmp_path}/t", DaySelection("2025-09-02")
    )
    assert result.counts == InsertCounts(3, 2, 1, 0, 2, 1)
    assert dict(
        result.table.notes(REJECTED, REJECTED_SCHEMA).drop("file_id").collect()
    ) == {
        "empty.csv": "empty file",
        "narrow.csv": "missing columns: order_no, seller_code",
        "legacy.csv": "not UTF-8 text",
        "cut.csv": "broken quotes",
        "_b.csv": HIDDEN,
    }


def test_sheet_argument_selects_worksheet(spark, inbox, tmp_path):
    header = [ACCRUALS.aliases[name][0] for name in ACCRUALS.hash_columns]
    (inbox / "r.xlsx").write_bytes(
        workbook(Cover=[["title"]], Data=[header, ["2025-09-02", *"abcd", 1.5]])
    )
    result = loading.import_accruals(
        spark, str(inbox), f"{tmp_path}/table", sheet="Data"
    )
    stored_df = result.table.read().select("sku", "total", "logistics")
    assert collect_rows(stored_df) == [("c", "1.5", None)]


def test_hash_without_date_deduplicates_across_months(table, tmp_path):
    layout = replace(ORDERS, hash_columns=["order_no"])
    for day, expected_count in (("2025-07-01", 1), ("2025-09-02", 0)):
        file = {
            "file_name": "a.csv",
            "file_bytes": make_delimited_file([HEADER, line(1, day=day)]),
        }
        result = loading.import_files(
            table("export_files", file), tmp_path, layout, DaySelection(day)
        )
        assert result.counts.inserted == expected_count


def test_export_round_trip_preserves_values_and_supports_reports(
    spark, rough_dir, tmp_path
):
    order_lines_df = read_table(spark, rough_dir, "order_lines")
    export_path = loading.write_export(order_lines_df, f"{tmp_path}/history", ORDERS)
    result = loading.import_orders(spark, export_path, f"{tmp_path}/order_lines")
    expected = [
        [cell or None for cell in row]
        for row in collect_rows(order_lines_df.select(*ORDERS.aliases))
    ]
    assert_same_rows(result.rows.select(*ORDERS.aliases), expected)
    assert (
        result.counts.inserted
        == order_lines_df.select(ORDERS.row_hash()).distinct().count()
    )
    assert sales_windows(spark, str(tmp_path)).count() > 100


@pytest.mark.usefixtures("small_blocks")
def test_multi_block_files_are_fully_parsed_or_fully_rejected(spark, inbox):
    rng = random.Random(6)
    names = [
        "".join(rng.choices(['"', '"', ";", "\n", "\n", "\r\n", "ё", " "], k=n % 9))
        for n in range(300)
    ]
    body = make_delimited_file([line(n, name) for n, name in enumerate(names)])
    preamble = b"\xef\xbb\xbftitle row\n" + make_delimited_file(
        [[*HEADER, "x\n" * 120]]
    )
    unescaped_quote_row = b'o300;5" disk;2025-09-02;code;a"b"c"\n'
    (inbox / "1_large.csv").write_bytes(
        preamble + body + unescaped_quote_row + body[:-2]
    )
    (inbox / "2_open.csv").write_bytes(preamble + body + b'o;s;d;c;"never\nclosed\n')
    (inbox / "3_after.csv").write_bytes(preamble + body + b'o;s;d;c;"a"b\n' + body)
    (inbox / "4_legacy.csv").write_bytes(preamble + body + b"\xff\n" + body)

    parsed_df = parse_inbox(
        Inbox(spark, str(inbox), start_row=2, piece_bytes=1000), ORDERS
    )
    rows = parsed_df.orderBy("file_id", "row_no").collect()
    valid_rows = [row for row in rows if row.file_id == 1 and row.row_no is not None]
    assert [row.item_name or "" for row in valid_rows] == [*names, 'a"b"c"', *names]
    assert [(row.file_id, row.problem) for row in rows if row.file_id > 1] == [
        (2, "broken quotes"),
        (3, "broken quotes"),
        (4, "not UTF-8 text"),
    ]


def test_parsing_matches_strict_csv_reader_on_random_files(spark, inbox):
    rng, expected = random.Random(1), []
    tokens = ['"', ';"', '";', '"\n', '""', ";", "\n", "\n", "\r\n", "a", " ", "\\"]
    for file_id in range(150):
        body = "".join(rng.choices(tokens, k=rng.randint(1, 12)))
        (inbox / f"{file_id}_random.csv").write_bytes(
            make_delimited_file([HEADER]) + body.encode()
        )
        rows, is_malformed = files.split(body, ";")
        padded_rows = [[cell or None for cell in row + [""] * 5][:5] for row in rows]
        expected += (
            [(file_id, None)]
            if is_malformed
            else [(file_id, row) for row in padded_rows if any(row)]
        )

    parsed_df = parse_inbox(Inbox(spark, str(inbox)), ORDERS).orderBy(
        "file_id", "row_no"
    )
    data_or_error_df = parsed_df.filter(
        "size(array_compact(cells)) > 0 OR problem IS NOT NULL"
    )
    assert 20 < sum(cells is None for _, cells in expected) < 130
    assert collect_rows(data_or_error_df.select("file_id", "cells")) == expected


def test_unknown_duplicate_and_blank_columns_are_stored_in_file_order(
    spark, inbox, tmp_path
):
    header = ["Note", *HEADER[::-1], "", "Note", "order", ""]
    rows = [
        header,
        ["a", *line(1)[::-1], "b", "", "c", "", "beyond"],
        ["", *line(2, "n")[::-1]],
    ]
    (inbox / "1_wide.csv").write_bytes(b"\xef\xbb\xbf" + make_delimited_file(rows))
    (inbox / "2_narrow.csv").write_bytes(
        make_delimited_file([HEADER[:4], line(3, "beyond")])
    )
    table = loading.import_orders(spark, str(inbox), f"{tmp_path}/table").table
    wide_header = [name or None for name in header]
    assert_same_rows(
        loading.read_raw_rows(table).drop(ROW_HASH_COLUMN),
        [
            (1, wide_header, ["a", None, *line(1)[3::-1], "b", None, "c", None]),
            (1, wide_header, [None, *line(2, "n")[::-1], None, None, None, None]),
            (2, HEADER[:4], line(3)[:4]),
        ],
    )


def test_excel_dates_match_day_filter_only_when_date_cells_enabled(
    spark, inbox, tmp_path, monkeypatch
):
    header = [
        *(ACCRUALS.aliases[name][0] for name in ACCRUALS.hash_columns),
        "Seen",
        "Time",
    ]
    row = [
        (45902.75, 14),
        *"abc",
        45902,
        (45902, '0" days"'),
        (61, "[Red]dd.mm.yy"),
        (0.5, "h:mm"),
    ]
    workbook_bytes = workbook(Data=[header, row])
    (inbox / "1_dated.xlsx").write_bytes(workbook_bytes)
    (inbox / "2_huge.xlsx").write_bytes(workbook_bytes + b" ")
    monkeypatch.setattr("stallwise.sources.files.MOST_FILE_BYTES", len(workbook_bytes))
    for date_cells in (False, True):
        result = loading.import_accruals(
            spark,
            str(inbox),
            f"{tmp_path}/table",
            DaySelection("2025-09-02"),
            None,
            date_cells,
        )
        assert result.counts.inserted == date_cells
    assert result.table.read().first().cells == [
        *("2025-09-02", *"abc", "45902", "45902", "1900-03-01", "0.5")
    ]
    assert collect_rows(result.rejected) == [(2, "huge.xlsx", TOO_LARGE)]
