"""Builders for small test inputs. All names, IDs and amounts in the tests are synthetic."""

from __future__ import annotations

import csv
import io
import json
import zipfile
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any
from urllib.parse import quote
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallwise.operators.small import create_local_dataframe
from stallwise.sources.tables import SCHEMAS

DEFAULT_TIMESTAMP = datetime(2025, 9, 1, 6)
DEFAULTS = {
    "loaded_at": DEFAULT_TIMESTAMP,
    "fetched_at": DEFAULT_TIMESTAMP,
    "received_at": DEFAULT_TIMESTAMP,
    "sent_at": DEFAULT_TIMESTAMP,
    "start_row": 1,
}

_SHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)


def make_seller_table(
    spark: SparkSession, name: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows), StructType.fromDDL(SCHEMAS[name])
    )


def make_arrow_table(name: str, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    id_type = str if name == "stage_stock" else int
    records = [
        fill_row_defaults(row, schema.names[0], id_type(n))
        for n, row in enumerate(rows, 1)
    ]
    assert all(set(row) <= {*schema.names, *DEFAULTS} for row in records)
    return pa.Table.from_pylist(records, schema)


def fill_row_defaults(
    row: Mapping[str, Any], id_column: str, row_id: Any
) -> dict[str, Any]:
    """Fill in a row's ID and required columns, and serialize a non-string body as JSON."""
    record = {**DEFAULTS, id_column: row_id, **row}
    if not isinstance(record.get("body"), str | None):
        record["body"] = json.dumps(record["body"], ensure_ascii=False)
    return record


def applied(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Sequence,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_local_dataframe(
        spark, enumerate(values), f"place int, cell {data_type}"
    ).repartition(2)
    return [
        result
        for _, result in sorted(df.select("place", function(F.col("cell"))).collect())
    ]


def write_files(folder: Path, files: Iterable[Mapping[str, Any]]) -> str:
    """Write ``export_files`` rows as files, encoding their read options in the paths."""
    for file in files:
        sheet_dir = f"sheet={quote(file['sheet'])}" if file["sheet"] else ""
        parent = folder / sheet_dir / f"start_row={file['start_row']}"
        parent.mkdir(parents=True, exist_ok=True)
        (parent / f"{file['file_id']}_{file['file_name']}").write_bytes(
            file["file_bytes"]
        )
    return str(folder)


def write_responses(folder: Path, responses: Iterable[Mapping[str, Any]]) -> str:
    """Write ``api_responses`` rows as files, encoding their metadata in the paths."""
    for response in responses:
        partition_keys = [
            k
            for k in ("kind", "subject", "date_from", "date_to")
            if response.get(k) is not None
        ]
        parent = folder.joinpath(
            *(f"{k}={quote(str(response[k]), safe='')}" for k in partition_keys)
        )
        parent.mkdir(parents=True, exist_ok=True)
        (parent / f"{response['response_id']}_a.json").write_bytes(
            (response["body"] or "").encode()
        )
    return str(folder)


def make_delimited_file(
    rows: Iterable[Sequence], delimiter: str = ";", encoding: str = "utf-8"
) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter).writerows(rows)
    return buffer.getvalue().encode(encoding)


def workbook(**sheets: Sequence[Sequence]) -> bytes:
    """Build an XLSX workbook whose worksheet parts are numbered in reverse order.

    Odd rows use shared strings and even rows use inline strings. A tuple cell is
    ``(number, format)``, where the format is a built-in format ID or a custom format code.
    """
    shared_strings: list[str] = []
    formats: list[int | str] = [0]

    def render_cell(value: Any, row_no: int, col_no: int) -> str:
        col_letters = (chr(64 + col_no // 26) if col_no >= 26 else "") + chr(
            65 + col_no % 26
        )
        tag_start = f'<c r="{col_letters}{row_no}"'
        if isinstance(value, tuple):
            formats.append(value[1])
            return f'{tag_start} s="{len(formats) - 1}"><v>{value[0]}</v></c>'
        if not isinstance(value, str):
            return "" if value is None else f"{tag_start}><v>{value}</v></c>"
        if row_no % 2 == 0:
            return f'{tag_start} t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(
            f"<si><r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r></si>"
        )
        return f'{tag_start} t="s"><v>{len(shared_strings) - 1}</v></c>'

    parts, sheet_entries, relationships = {}, "", ""
    for index, (name, rows) in enumerate(sheets.items()):
        part = f"worksheets/sheet{len(sheets) - index}.xml"
        xml_rows = [
            f'<row r="{n}">{"".join(render_cell(value, n, col) for col, value in enumerate(row))}</row>'
            for n, row in enumerate(rows, 1)
            if row
        ]
        parts[part] = (
            f"<worksheet {_SHEET_XMLNS}><sheetData>{''.join(xml_rows)}</sheetData></worksheet>"
        )
        sheet_entries += (
            f'<sheet name="{name}" sheetId="{index + 1}" r:id="link{index}"/>'
        )
        relationships += f'<Relationship Id="link{index}" Target="{part}"/>'
    sheets_xml = f"<sheets>{sheet_entries}</sheets>"
    parts["workbook.xml"] = (
        f"<workbook {_SHEET_XMLNS} {_RELATIONSHIPS_XMLNS}>{sheets_xml}</workbook>"
    )
    parts["_rels/workbook.xml.rels"] = f"<Relationships>{relationships}</Relationships>"
    parts["sharedStrings.xml"] = f"<sst {_SHEET_XMLNS}>{''.join(shared_strings)}</sst>"
    format_ids = {
        code: 200 + n for n, code in enumerate(formats) if isinstance(code, str)
    }
    custom_formats = "".join(
        f"<numFmt numFmtId='{n}' formatCode='{code}'/>"
        for code, n in format_ids.items()
    )
    cell_styles = "".join(
        f'<xf numFmtId="{format_ids.get(fmt, fmt)}"/>' for fmt in formats
    )
    styles_xml = f"<numFmts>{custom_formats}</numFmts><cellXfs>{cell_styles}</cellXfs>"
    parts["styles.xml"] = f"<styleSheet {_SHEET_XMLNS}>{styles_xml}</styleSheet>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in parts.items():
            archive.writestr(f"xl/{name}", content)
    return buffer.getvalue()
