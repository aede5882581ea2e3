"""Reference implementations of export ingestion and upload parsing, using Python's CSV reader."""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator
from datetime import date
from fractions import Fraction
from xml.dom import minidom

from stallwise.plans.imports.layouts import ExportLayout
from tests.by_hand.cells import day, md5, read_stored_rows

SEPARATORS = {"comma": ",", "tab": "\t", "semicolon": ";", "pipe": "|"}
NULL_TOKENS = ("", "NULL", "null", "N/A", "n/a", "NA", "na")


def read_sheet_cells(file: dict) -> dict[tuple[int, int], str] | None:
    """Return the selected sheet's non-empty cells by (row, column), or ``None`` if unreadable."""
    if not zipfile.is_zipfile(io.BytesIO(file["file_bytes"])):
        return None
    workbook = zipfile.ZipFile(io.BytesIO(file["file_bytes"]))

    def read_nodes(part: str, tag: str) -> list:
        return minidom.parseString(workbook.read(f"xl/{part}")).getElementsByTagName(
            tag
        )

    def get_text(node: minidom.Element, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    sheet_rel_ids = {}
    for position, sheet in enumerate(read_nodes("workbook.xml", "sheet")):
        sheet_rel_ids[str(position)] = sheet_rel_ids[sheet.getAttribute("name")] = (
            sheet.getAttribute("r:id")
        )
    relationships = read_nodes("_rels/workbook.xml.rels", "Relationship")
    part_paths = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    if (file["sheet"] or "0") not in sheet_rel_ids:
        return None
    shared_strings = [
        get_text(item, "t") for item in read_nodes("sharedStrings.xml", "si")
    ]
    cells = {}
    for cell in read_nodes(part_paths[sheet_rel_ids[file["sheet"] or "0"]], "c"):
        address, value = cell.getAttribute("r"), get_text(cell, "v") or get_text(
            cell, "t"
        )
        letters, col_no = address.rstrip("0123456789"), 0
        for letter in letters:
            col_no = col_no * 26 + ord(letter) - 64
        position = (int(address[len(letters) :]), col_no)
        cells[position] = (
            shared_strings[int(value)] if cell.getAttribute("t") == "s" else value
        )
    return {position: value for position, value in cells.items() if value}


def read_sheet_rows(file: dict) -> list[list[str]]:
    cells = read_sheet_cells(file) or {}
    rows = [[] for _ in range(max((row_no for row_no, _ in cells), default=0))]
    for (row_no, col_no), value in sorted(cells.items()):
        rows[row_no - 1] += [""] * (col_no - 1 - len(rows[row_no - 1])) + [value]
    return rows


def split(text: str, separator: str) -> tuple[list[list[str]], bool]:
    """Parse delimited text and return its rows and whether quoting had to be disabled."""

    def read_rows(**dialect: object) -> list[list[str]]:
        rows = csv.reader(io.StringIO(text, newline=""), delimiter=separator, **dialect)
        return [row or [""] for row in rows]

    try:
        return read_rows(strict=True), False
    except csv.Error:
        return read_rows(quoting=csv.QUOTE_NONE), True


def file_extension(file: dict) -> str:
    return file["file_name"].rpartition(".")[2].lower()


def parse_export(file: dict) -> list[list[str]]:
    """Return an export's header and data rows, or an empty list if it is unreadable."""
    if file_extension(file) == "xlsx":
        return [row for row in read_sheet_rows(file) if row]
    try:
        rows, is_malformed = split(file["file_bytes"].decode("utf-8-sig"), ";")
    except UnicodeDecodeError:
        return []
    return [] if is_malformed else [row for row in rows if row != [""]]


def find_header(
    header: list[str], layout: ExportLayout, column: str
) -> tuple[str, int | None]:
    names = [
        (name.strip() if layout.loose_headers else name).lower() for name in header
    ]
    aliases = [alias.lower() for alias in layout.aliases[column]]
    matches = [("exact", names.index(alias)) for alias in aliases if alias in names]
    if layout.loose_headers:
        matches += [
            ("contains", n)
            for a in aliases
            for n, name in enumerate(names)
            if a in name
        ]
    return matches[0] if matches else ("missing", None)


def import_exports(
    data_dir: str, layout: ExportLayout, table: str, use_source_columns: bool = False
) -> tuple[list, list]:
    """Import the files sequentially and return the inserted rows and per-file statistics.

    Each row contains the layout's columns or, if ``use_source_columns`` is set, the source
    file's headers and their corresponding values.
    """

    def hash_row(row: dict) -> str:
        return md5([row[name] for name in layout.hash_columns], layout.hash_separator)

    existing_hashes = set(map(hash_row, read_stored_rows(data_dir, table)))
    inserted, statistics = [], []
    for file in read_stored_rows(data_dir, "export_files", kind=layout.kind):
        header, *lines = parse_export(file) or [[]]
        column_indices = {
            name: find_header(header, layout, name)[1] for name in layout.aliases
        }
        accepted = all(column_indices[name] is not None for name in layout.hash_columns)
        rows = [
            {
                name: dict(enumerate(line)).get(index) or None
                for name, index in column_indices.items()
            }
            | {"line": (line + [""] * len(header))[: len(header)]}
            for line in (lines if accepted else [])
        ]
        dated_rows = [(day(row[layout.day_column]) or date.min, row) for row in rows]
        rows_in_range = [
            row
            for row_date, row in dated_rows
            if date(2025, 9, 1) <= row_date <= date(2025, 9, 20)
        ]
        hashes = list(map(hash_row, rows_in_range))
        unique_hashes = set(hashes)
        new_hashes = [h for h in hashes if h not in existing_hashes]
        counts = map(
            len,
            (
                rows,
                rows_in_range,
                unique_hashes,
                unique_hashes & existing_hashes,
                new_hashes,
                set(new_hashes),
            ),
        )
        statistics.append((file["file_id"], accepted, *counts))
        for row_hash, row in zip(hashes, rows_in_range, strict=True):
            if row_hash not in existing_hashes:
                existing_hashes.add(row_hash)
                source_data = [
                    [cell or None for cell in cells]
                    for cells in (header, row.pop("line"))
                ]
                inserted.append(
                    (
                        row_hash,
                        file["file_id"],
                        *(source_data if use_source_columns else row.values()),
                    )
                )
    return inserted, statistics


def list_text_files(data_dir: str) -> list[dict]:
    uploads = read_stored_rows(data_dir, "export_files", kind="upload")
    return [
        file
        for file in uploads
        if file["file_bytes"] and file_extension(file) in ("csv", "tsv", "txt")
    ]


def detect_format(file: dict) -> tuple[str, str, float, str]:
    """Return a text file's encoding, separator, best separator score and decoded text."""
    data = file["file_bytes"]
    encoding = next(
        name
        for name in ("utf-8", "gbk", "latin-1")
        if data.decode(name, "ignore") == data.decode(name, "replace")
    )
    head = data[:4096].decode(encoding, "ignore").split("\n")[:5]
    lines = [line.strip() for line in head if line.strip()] or [""]
    scores = {}
    for name, separator in SEPARATORS.items():
        counts = [line.count(separator) for line in lines]
        scores[name] = Fraction(sum(counts), len(counts)) / (
            1 + max(counts) - min(counts)
        )
    best = max(scores, key=scores.get)
    detected = best if scores[best] >= 0.5 else "comma"
    separator_name = {"tsv": "tab", "csv": detected.replace("tab", "comma")}.get(
        file_extension(file), detected
    )
    text = data.decode(encoding).removeprefix("\N{BYTE ORDER MARK}")
    return encoding, separator_name, float(scores[best]), text


def find_valid_separator(file: dict) -> tuple:
    _, detected, _, text = detect_format(file)
    for name in (detected, *SEPARATORS):
        rows, quotes_ignored = split(text, SEPARATORS[name])
        header, *body = rows[file["start_row"] - 1 :] or [[]]
        width_matches = [len(row) == len(header) for row in body]
        if (
            len(header) >= 2
            and body
            and 5 * sum(width_matches[:10]) >= 4 * len(width_matches[:10])
        ):
            return (
                name,
                len(header),
                len(body),
                width_matches.count(False),
                quotes_ignored,
            )
    return (None,) * 5


def uploads(source: str | list[dict]) -> Iterator[tuple[int, list[str], list[list]]]:
    """Yield the ID, column names and cleaned rows per upload in a data directory or file list."""
    is_directory = isinstance(source, str)
    for file in (
        read_stored_rows(source, "export_files", kind="upload")
        if is_directory
        else source
    ):
        rows = read_sheet_rows(file) if file_extension(file) == "xlsx" else []
        if file_extension(file) in ("csv", "tsv", "txt"):
            _, separator, _, text = detect_format(file)
            rows, _ = split(text, SEPARATORS[separator])
        header, *body = rows[file["start_row"] - 1 :] or [[]]
        names = [name.strip() or f"Column_{n}" for n, name in enumerate(header)]
        aligned = [
            [c.lstrip(" ") for c in (row + [""] * len(names))[: len(names)]]
            for row in body
        ]
        cleaned = [
            [None if cell in NULL_TOKENS else cell for cell in row] for row in aligned
        ]
        yield file["file_id"], names, [row for row in cleaned if any(row)]


def expected_upload_cells(source: str | list[dict]) -> list[tuple]:
    return [
        (file_id, row_no, col_no, names[col_no - 1], cell)
        for file_id, names, rows in uploads(source)
        for row_no, row in enumerate(rows, 1)
        for col_no, cell in enumerate(row, 1)
    ]


def expected_workbook_cells(data_dir: str) -> list[tuple]:
    workbooks = [
        file
        for file in read_stored_rows(data_dir, "export_files")
        if file_extension(file) == "xlsx"
    ]
    return [
        (file["file_id"], *position, value)
        for file in workbooks
        for position, value in (read_sheet_cells(file) or {}).items()
    ]


def legacy_encoded_files(data_dir: str) -> list[dict]:
    """Return text files with ``encoding`` and ``text``, re-encoding most that contain Cyrillic."""
    text_files = []
    for file in read_stored_rows(data_dir, "export_files"):
        is_text = file["file_bytes"] and file_extension(file) in ("csv", "tsv", "txt")
        if is_text and file["kind"] in ("accruals", "upload"):
            encoding, _, _, text = detect_format(file)
            if file["file_id"] % 3 and any(
                "\u0400" <= char <= "\u04ff" for char in text
            ):
                encoding = ("windows-1251", "koi8-r")[file["file_id"] % 3 - 1]
                file["file_bytes"] = text.encode(encoding, "replace")
                text = file["file_bytes"].decode(encoding)
            text_files.append(file | {"encoding": encoding, "text": text})
    return text_files
