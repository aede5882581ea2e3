"""Tests that large files parse like small ones and fail in isolation. Corrupt data is synthetic."""

from __future__ import annotations

import bz2
import csv
import gzip
import io
import random
import re

import pytest
from pyspark.sql import functions as F

from stallwise.models.encodings import EncodingModel
from stallwise.plans.imports import loading
from stallwise.plans.imports.layouts import ORDERS
from stallwise.plans.imports.parsing import parse_export_files, parse_inbox
from stallwise.plans.uploads import cells, formats
from stallwise.sources.files import REJECTED, REJECTED_SCHEMA, Inbox
from stallwise.streaming.ingest import ingest_export_files
from stallwise.streaming.runs import StreamRun
from tests.building import make_delimited_file, write_files
from tests.by_hand import files
from tests.comparing import assert_same_rows, collect_rows

HEADER = ["订单号码", "发货号码", "正在处理中", "货号", "商品名称"]
HEADER_LINE = ";".join(HEADER)


def make_order_file(*order_numbers):
    return make_delimited_file(
        [HEADER, *([f"o{n}", "s", "2025-09-02", "code", "x"] for n in order_numbers)]
    )


def make_file_records(contents, start_row=1):
    return [
        {
            "file_id": n,
            "file_name": name,
            "sheet": None,
            "start_row": start_row,
            "file_bytes": data,
        }
        for n, (name, data) in enumerate(contents, 1)
    ]


def collect_in_file_order(parsed_df):
    data_or_error_df = parsed_df.filter(
        "size(array_compact(cells)) > 0 OR problem IS NOT NULL"
    )
    return collect_rows(
        data_or_error_df.orderBy("file_id", "row_no").select(
            "file_id", "problem", "cells"
        )
    )


@pytest.mark.parametrize("streamed", [False, True], ids=["batch", "stream"])
def test_corrupt_and_very_wide_files_do_not_abort_import(
    spark, inbox, tmp_path, streamed
):
    contents = {
        "1_good.csv": make_order_file(1),
        "2_packed.csv.gz": gzip.compress(make_order_file(2)),
        "3_packed.csv.bz2": bz2.compress(make_order_file(3)),
        "4_cut.csv.gz": gzip.compress(make_order_file(*range(100, 9000)))[:-300],
        "5_not packed.csv.gz": make_order_file(5),
        "6_wide and legacy.csv": b"\xff" + b";" * 1_100_000,
        "7_wide.csv": make_order_file(7)[:-2] + b";" * 1_100_000,
        "8_odd.csv.lz4": make_order_file(8),
    }
    for name, data in contents.items():
        (inbox / name).write_bytes(data)
    import_args = (spark, str(inbox), f"{tmp_path}/table")
    if streamed:
        ingest_export_files(
            *import_args, StreamRun(f"{tmp_path}/progress"), ORDERS
        ).awaitTermination()
    else:
        loading.import_orders(*import_args)
    table = loading.export_table(spark, import_args[2], ORDERS)
    assert_same_rows(
        table.read().select("order_no"), [("o1",), ("o2",), ("o3",), ("o7",)]
    )
    rejected_files = table.notes(REJECTED, REJECTED_SCHEMA).collect()
    assert {row.file_id: row.problem.partition(":")[0] for row in rejected_files} == {
        4: "damaged archive",
        5: "damaged archive",
        6: "not UTF-8 text",
        8: "unsupported compression",
    }


def test_all_readers_agree_on_carriage_returns_and_random_quoting(spark, table, inbox):
    rng = random.Random(2)
    texts = [
        f'{HEADER_LINE}\r\n"\r";s;d;c;x\r\no;s;d;c;"last\r"\r\n',
        f'{HEADER_LINE}\n"\r"\no;s;d;c;"last\r"\n',
        f"{HEADER_LINE}\ro1;s;d;c;x\r\ro2;s;d;c\r",
        f'\n{HEADER_LINE}\ro1;s;d;c;"a\nb"\ro2;s\r',
        f'{HEADER_LINE}\n \no1;s\r\n\r\no2;s;d;c;"a\r\nb"\r\n',
    ]
    for line_end in ("\n", "\r\n") * 40:
        tokens = [
            '"',
            ';"',
            '";',
            f'"{line_end}',
            '""',
            ";",
            line_end,
            line_end,
            "\r",
            "\n",
            "a",
            " ",
            "\\",
            "#",
        ]
        texts.append(
            HEADER_LINE + line_end + "".join(rng.choices(tokens, k=rng.randint(1, 10)))
        )
    input_files = make_file_records(("a.csv", text.encode()) for text in texts)
    expected = []
    for file_id, text in enumerate(texts, 1):
        (_, *rows), is_malformed = files.split(text.lstrip(), ";")
        padded_rows = [[cell or None for cell in row + [""] * 5][:5] for row in rows]
        valid_rows = [(file_id, None, row) for row in padded_rows if any(row)]
        expected += [(file_id, "broken quotes", None)] if is_malformed else valid_rows

    assert (
        collect_in_file_order(
            parse_export_files(table("export_files", *input_files), ORDERS)
        )
        == expected
    )
    parsed_df = parse_inbox(
        Inbox(spark, write_files(inbox, input_files), piece_bytes=10), ORDERS
    )
    assert collect_in_file_order(parsed_df) == expected


@pytest.mark.usefixtures("small_blocks")
def test_large_export_is_read_in_parallel_without_shuffle(spark, inbox, plan_of):
    (inbox / "1_large.csv").write_bytes(make_order_file(*range(1000)))
    parsed_df = parse_inbox(Inbox(spark, str(inbox), piece_bytes=1000), ORDERS)
    plan = plan_of(parsed_df)
    assert "Scan csv" in plan and not re.findall(
        r"Window|\) Exchange|Python|Arrow", plan
    )
    rows = sorted(
        collect_rows(parsed_df.select("row_no", "order_no", F.spark_partition_id()))
    )
    assert [row[1] for row in rows] == [f"o{n}" for n in range(1000)]
    assert len({row[2] for row in rows}) > 5


@pytest.mark.usefixtures("small_blocks")
def test_large_export_with_multiline_cells_is_read_in_parallel(spark, inbox):
    rng = random.Random(3)
    names = ["x", "a\nb", "\n", '"\n"', ';\n;""\n', "\n\n;", 'ё"', "long\n" * 1500]
    sampled_names = rng.choices(names, [30] * 7 + [1], k=1500)
    rows = [
        [f"o{n}", "s", "d", rng.choice(names[:7]), name]
        for n, name in enumerate(sampled_names)
    ]
    # These lines are ambiguous: each is valid whether parsing starts inside or outside quotes.
    rows += [["\n"] * 5] * 700
    (inbox / "1_large.csv").write_bytes(make_delimited_file([HEADER, *rows]))
    parsed_df = parse_inbox(Inbox(spark, str(inbox), piece_bytes=1000), ORDERS)
    actual = sorted(
        collect_rows(parsed_df.select("row_no", "cells", F.spark_partition_id()))
    )
    assert [row[1] for row in actual] == rows
    assert len({row[2] for row in actual}) > 5


def listing(rng, values, delimiter=",", line_end="\r\n", title=()):
    rows = [
        [rng.choice(values) for _ in range(rng.choice([0, 2, 3, 3, 4]))]
        for _ in range(500)
    ]
    buffer = io.StringIO()
    well_formed_rows = [["a", "b", "c"]] * 5
    csv.writer(buffer, delimiter=delimiter, lineterminator=line_end).writerows(
        [*title, [" x ", "", "z"], *well_formed_rows, *rows]
    )
    return buffer.getvalue()


@pytest.mark.usefixtures("small_blocks")
def test_large_uploads_produce_same_cells_as_small_uploads(spark, inbox):
    rng = random.Random(4)
    values = ["1,5", " NA", "", "  two", 'say "so"', "\\"]
    text_with_title = listing(rng, values, ";", title=[["Weekly list"], []])
    input_files = make_file_records(
        [
            ("plain.csv", listing(rng, [*values, "ёж"]).encode("utf-8-sig")),
            (
                "chinese.txt",
                listing(rng, [*values, "西区", "億"], "|", "\n").encode("gbk"),
            ),
            (
                "late accent.tsv",
                (listing(rng, values, "\t", "\r") + "é\n").encode("latin-1"),
            ),
            ("breaks.csv", listing(rng, [*values, "a\nb\r\n"]).encode()),
            (
                "open quote.csv",
                (listing(rng, values) + '\t\r\n"never,closed\r\n').encode(),
            ),
            ("no rows.csv", b"a,b\n" + b"NA,\n" * 2000),
        ]
    )
    input_files += [
        make_file_records([("titled.txt", text_with_title.encode())], start_row=3)[0]
        | {"file_id": 7}
    ]
    source = Inbox(spark, write_files(inbox, input_files), piece_bytes=1000)
    dialects_df = formats.detect_large_file_dialects(
        source, "true", False, None
    ).orderBy("file_id")
    assert [row.line_end for row in dialects_df.collect()] == [
        "",
        "",
        "",
        "\r\n",
        "\r\n",
        "",
        "",
    ]
    parsed_df = cells.parse_inbox_uploads(source)
    assert_same_rows(
        cells.explode_cells(parsed_df).drop("file_name"),
        files.expected_upload_cells(input_files),
    )
    assert collect_rows(
        parsed_df.filter("problem IS NOT NULL").select("file_id", "problem")
    ) == [(6, "no data rows")]
    partitions_df = (
        parsed_df.filter("file_id = 1")
        .select(F.spark_partition_id(), F.array_size("rows"))
        .distinct()
    )
    assert len(actual := collect_rows(partitions_df)) > 1 and {
        size for _, size in actual
    } == {1}


@pytest.mark.usefixtures("small_blocks")
def test_large_upload_is_read_with_detected_encoding(spark, inbox):
    text = listing(random.Random(5), ["Дата", "Кухня", "ёршик", "12"], ";")
    input_files = make_file_records(
        (f"{encoding}.csv", text.encode(encoding))
        for encoding in ("windows-1251", "koi8-r")
    )
    source = Inbox(spark, write_files(inbox, input_files), piece_bytes=1000)
    cells_df = cells.explode_cells(
        cells.parse_inbox_uploads(source, model=EncodingModel())
    ).drop("file_name")
    assert_same_rows(
        cells_df,
        files.expected_upload_cells(
            [file | {"file_bytes": text.encode()} for file in input_files]
        ),
    )


@pytest.mark.usefixtures("small_blocks")
def test_large_upload_rows_are_numbered_and_materialized_as_parquet(
    spark, inbox, plan_of
):
    text = listing(
        random.Random(6), ["a\nb", "12", "NA", '"'], "|", "\n", title=[["List"]]
    )
    input_files = make_file_records([("names.txt", text.encode())], start_row=2)
    parsed_df = cells.parse_inbox_uploads(
        Inbox(spark, write_files(inbox, input_files), piece_bytes=1000)
    )
    assert_same_rows(
        cells.explode_cells(parsed_df).drop("file_name"),
        files.expected_upload_cells(input_files),
    )
    assert "Scan parquet" in plan_of(parsed_df)
    assert not re.findall(
        "Scan (parquet|csv|text|bin)", plan_of(parsed_df.dropna(subset="problem"))
    )
