"""Tests for delimited and workbook uploads. All files, including corrupt ones, are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from stallwise.operators.pivot_spec import Metric, PivotSpec
from stallwise.operators.small import create_local_dataframe
from stallwise.plans.pivots.browse import run_pivot
from stallwise.plans.uploads import cells, formats
from stallwise.sources.files import REJECTED, REJECTED_SCHEMA
from stallwise.sources.tables import SellerData
from tests.building import workbook, write_files
from tests.by_hand import files
from tests.by_hand.cells import read_stored_rows
from tests.comparing import assert_same_rows, collect_rows


def upload(name, data, **settings):
    return {"kind": "upload", "file_name": name, "file_bytes": data, **settings}


def test_parsing_random_text_matches_python_csv_reader(spark):
    rng = random.Random(8)
    texts = [
        "".join(rng.choices('aя""|;\t\n\r ', k=rng.randint(0, 12))) for _ in range(3000)
    ]
    cases = [(text, rng.choice(list(formats.SEPARATORS))) for text in texts]
    records_df = formats.with_records(
        create_local_dataframe(spark, cases, "text string, separator_name string")
    )
    actual_df = records_df.select(
        "text", "separator", F.transform("records", formats.record_cells), "quoting"
    )
    for text, separator, rows, quoting in actual_df.collect():
        assert (rows, not quoting) == files.split(text, separator), repr(text)


def test_ingests_uploads_from_folder(spark, rough_dir, tmp_path):
    uploads = read_stored_rows(rough_dir, "export_files", kind="upload")
    table = cells.ingest_uploads(
        spark, write_files(tmp_path / "in", uploads), f"{tmp_path}/cells"
    )
    expected = files.expected_upload_cells(rough_dir)
    assert_same_rows(table.read().drop("file_name"), expected)
    ids_without_cells = {file["file_id"] for file in uploads} - {
        row[0] for row in expected
    }
    rejected = table.notes(REJECTED, REJECTED_SCHEMA).collect()
    assert {row.file_id for row in rejected} == ids_without_cells


def test_ingests_workbooks_from_folder(spark, rough_dir, tmp_path):
    source = write_files(tmp_path / "in", read_stored_rows(rough_dir, "export_files"))
    table = cells.ingest_workbooks(spark, source, f"{tmp_path}/cells")
    assert_same_rows(
        table.read().drop("file_name"), files.expected_workbook_cells(rough_dir)
    )
    reason_prefixes = {
        row.problem.split()[0]
        for row in table.notes(REJECTED, REJECTED_SCHEMA).collect()
    }
    assert reason_prefixes == {"damaged", "the", "empty"}


def test_files_without_cells_report_rejection_reason(table):
    workbook_bytes = workbook(Data=[["a"], [1]])
    uploads_by_reason = {
        "empty file": upload("a.csv", b""),
        "unsupported file type": upload("b.pdf", b"a,b\n1,2"),
        "no header row": upload("c.csv", b"a,b\n", start_row=3),
        "no data rows": upload("d.csv", b"a,b\nNULL, \n\n"),
        "the workbook has no tab 1": upload("e.xlsx", workbook_bytes, sheet="1"),
        "damaged workbook: File is not a zip file": upload(
            "f.xlsx", workbook_bytes[:200]
        ),
        None: upload("g.xlsx", workbook_bytes),
    }
    parsed_df = cells.parse_uploads(table("export_files", *uploads_by_reason.values()))
    actual_df = parsed_df.select("problem", "file_name")
    assert dict(actual_df.collect()) == {
        reason: file["file_name"] for reason, file in uploads_by_reason.items()
    }


def test_separator_fallback_overrides_file_extension(table):
    misnamed_df = table("export_files", upload("tabs.csv", b"a\tb\n1\t2\n"))
    assert cells.parse_uploads(misnamed_df).first().rows == [["1\t2"]]
    assert cells.parse_uploads(misnamed_df, retry_separators=True).first().rows == [
        ["1", "2"]
    ]


def test_null_values_are_configurable(table):
    files_df = table("export_files", upload("a.csv", b"a,b,c\nNA,#N/A,\n"))
    assert cells.parse_uploads(files_df, null_words=["#N/A"]).first().rows == [
        ["NA", None, None]
    ]


@pytest.fixture
def price_list(table):
    data = "kind;qty;note;Kind\n园艺;2;5;x\n园艺;3.5;late;y\n".encode("gbk")
    return cells.explode_cells(
        cells.parse_uploads(table("export_files", upload("list.csv", data)))
    )


def test_build_upload_frame_infers_column_types(price_list):
    lossless_df = cells.build_upload_frame(price_list, 1)
    assert lossless_df.columns == ["kind", "qty", "note", "Kind_4"]
    assert_same_rows(lossless_df, [("园艺", 2.0, "5", "x"), ("园艺", 3.5, "late", "y")])
    assert_same_rows(
        cells.build_upload_frame(price_list, 1, lossy=True).select("note"),
        [(5.0,), (None,)],
    )


def test_registered_upload_can_be_pivoted(spark, price_list):
    data = SellerData(spark)
    data.register("my list", cells.build_upload_frame(price_list, 1))
    assert collect_rows(
        run_pivot(data, "my list", PivotSpec(metrics=[Metric("qty")]))
    ) == [(0, 5.5)]


@pytest.mark.parametrize(("cells_per_piece", "pieces"), [(1, 7), (6, 3), (14, 1)])
def test_row_numbers_are_contiguous_regardless_of_chunk_size(
    table, monkeypatch, cells_per_piece, pieces
):
    monkeypatch.setattr(cells, "CELLS_PER_PIECE", cells_per_piece)
    text = "a,b\n" + "".join(f"{n}\nNA, ,beyond the header\n" for n in range(1, 8))
    parsed_df = cells.parse_uploads(
        table("export_files", upload("long.csv", text.encode()))
    )
    assert parsed_df.count() == pieces
    actual_df = cells.select_named_columns(parsed_df, ["a", "b"]).select(
        "row_no", "a", "b"
    )
    assert_same_rows(actual_df, [(n, str(n), None) for n in range(1, 8)])
