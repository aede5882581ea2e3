"""Per-file operations with no built-in Spark expression: encodings, archives and workbooks.

These only convert bytes to text; Spark then splits rows and cells as for any other delimited
file. This module is pickled by value, so executors do not need the package installed.
"""

from __future__ import annotations

import bz2
import csv
import gzip
import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator, Mapping
from datetime import date, timedelta
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Supported upload encodings, in fallback order. Latin-1 can decode any byte sequence.
ENCODINGS = ("utf-8", "gbk", "latin-1")

# Number of leading bytes sampled to detect a text file's separator.
HEAD_BYTES = 4096

# Encoding detection maps each byte to a symbol: 0 for non-letter ASCII, 1 for an ASCII letter,
# and a distinct symbol for each byte from 128 up. Symbol pair ids are computed in this base.
NUM_SYMBOLS = 130
_BYTE_TO_SYMBOL = np.array(
    [*(chr(byte).isalpha() for byte in range(128)), *range(2, NUM_SYMBOLS)], np.int16
)

_MAX_SHEET_ROWS = 2**20

_DECOMPRESSORS = {"gz": gzip.open, "gzip": gzip.open, "bz2": bz2.open}

# Ids of Excel's built-in date formats, including the East Asian ones.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 55), 57, 58}
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|\[[^]]*]|[\\_*].')
# Workbook escape sequences for control characters not allowed in XML, and a literal underscore.
_ESCAPED_CHAR_PATTERN = re.compile(r"_x(00[01][0-9A-F]|005F)_")

_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    ValueError,
    RuntimeError,
    OSError,
)


def decode_text(file_bytes: Column, preferred_encoding: Column) -> Column:
    """Decode bytes to a struct of the first valid ``encoding``, full ``text`` and its ``head``.

    A non-null ``preferred_encoding`` is tried before the defaults.
    """

    def decode_batch(batch: pa.Array, encodings: pa.Array) -> pa.Array:
        result_type = pa.struct(
            dict.fromkeys(["encoding", "text", "head"], pa.string())
        )
        files = (
            (data.as_py(), encoding.as_py())
            for data, encoding in zip(batch, encodings, strict=True)
        )
        decoded = (
            _decode(data, encoding) if data else None for data, encoding in files
        )
        return pa.array(decoded, result_type, size=len(batch))

    return F.arrow_udf(decode_batch, "encoding string, text string, head string")(
        file_bytes, preferred_encoding
    )


def byte_pairs(word: Column, encoding: Column) -> Column:
    """Return the byte pair ids of an encoded word, or null if it cannot be encoded."""

    def encode_pairs(text: str, encoding_name: str) -> np.ndarray | None:
        try:
            return _extract_symbol_pairs(text.encode(encoding_name))
        except UnicodeEncodeError:
            return None

    def encode_batch(words: pa.Array, encodings: pa.Array) -> pa.Array:
        return pa.array(
            list(map(encode_pairs, words.to_pylist(), encodings.to_pylist())),
            pa.list_(pa.int16()),
        )

    return F.arrow_udf(encode_batch, "array<short>")(word, encoding)


def byte_pair_scores(file_bytes: Column, weights: Mapping[str, np.ndarray]) -> Column:
    """Score each encoding by summing its byte pair weights, or as -inf if decoding fails."""

    def score_file(data: bytes) -> list[float]:
        counts = np.bincount(_extract_symbol_pairs(data), minlength=NUM_SYMBOLS**2)
        pair_ids = np.flatnonzero(counts)
        return [
            (
                float(pair_weights[pair_ids] @ counts[pair_ids])
                if _can_decode(data, encoding)
                else -np.inf
            )
            for encoding, pair_weights in weights.items()
        ]

    def score_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [score_file(data.as_py() or b"") for data in batch], pa.list_(pa.float64())
        )

    return F.arrow_udf(score_batch, "array<double>")(file_bytes)


def check_archive_integrity(file_bytes: Column | str, file_name: Column) -> Column:
    """Fully decompress a file, discarding the output. Return the error, or null on success."""

    def check_file(data: bytes, name: str) -> str | None:
        open_archive = _DECOMPRESSORS.get(name.rpartition(".")[2].lower())
        if open_archive is None:
            return "unsupported compression: use gzip or bzip2"
        try:
            with open_archive(io.BytesIO(data)) as stream:
                while stream.read(2**20):
                    pass
        except _CORRUPT_FILE_ERRORS as error:
            return f"damaged archive: {error}"
        return None

    def check_batch(batch: pa.Array, names: pa.Array) -> pa.Array:
        files = zip(batch, names, strict=True)
        return pa.array(
            [check_file(data.as_py(), name.as_py()) for data, name in files],
            pa.string(),
        )

    return F.arrow_udf(check_batch, "string").asNondeterministic()(
        file_bytes, file_name
    )


def chunk_lines(lines_df: DataFrame, min_bytes: int) -> DataFrame:
    """Concatenate consecutive ``line`` values per ``uri`` and ``block``, without a shuffle.

    Each chunk has ``file_bytes`` and a zero-based ``piece`` index within its block. Only a block's
    last chunk can be smaller than ``min_bytes``, and none exceeds it by more than one Arrow batch.
    """

    def iter_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, bytes]]:
        for batch in batches:
            run_ends = (
                pc.run_end_encode(batch[name]).run_ends.to_pylist()
                for name in ("uri", "block")
            )
            offsets = sorted({0}.union(*run_ends))
            grouped = pa.ListArray.from_arrays(offsets, batch["line"])
            segments = pc.binary_join(grouped, pa.scalar(b"\n", batch["line"].type))
            for start, segment in zip(offsets, segments, strict=False):
                yield batch.drop_columns("line").slice(
                    start, 1
                ), segment.as_py() + b"\n"

    def iter_chunks(segments: Iterator[bytes]) -> Iterator[bytes]:
        chunk = b""
        for segment in segments:
            chunk += segment
            if len(chunk) >= min_bytes:
                yield chunk
                chunk = b""
        if chunk:
            yield chunk

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for metadata, group in groupby(iter_segments(batches), key=itemgetter(0)):
            for index, chunk in enumerate(iter_chunks(map(itemgetter(1), group))):
                indexed = metadata.append_column("piece", pa.array([index], pa.int32()))
                yield indexed.append_column("file_bytes", pa.array([chunk]))

    metadata_schema = "uri string, modified timestamp, block bigint"
    return lines_df.mapInArrow(
        chunk_partition, f"{metadata_schema}, piece int, file_bytes binary"
    )


def workbook_to_text(
    file_bytes: Column, sheet: Column, separator: str, parse_dates: bool = False
) -> Column:
    """Convert a worksheet to a struct with delimited ``text``, or a ``problem`` on failure.

    ``sheet`` is null for the first sheet, digits for a zero-based index, or else the sheet name.
    With ``parse_dates``, date-formatted numbers are rendered as ``yyyy-MM-dd``.
    """

    def convert_batch(batch: pa.Array, sheets: pa.Array) -> pa.Array:
        workbooks = (
            (data.as_py(), sheet_ref.as_py())
            for data, sheet_ref in zip(batch, sheets, strict=True)
        )
        results = (
            _convert_workbook(data, sheet_ref, separator, parse_dates) if data else None
            for data, sheet_ref in workbooks
        )
        result_type = pa.struct(dict.fromkeys(["text", "problem"], pa.string()))
        return pa.array(results, result_type, size=len(batch))

    return F.arrow_udf(convert_batch, "text string, problem string")(file_bytes, sheet)


def _extract_symbol_pairs(data: bytes) -> np.ndarray:
    """Return the ids of adjacent symbol pairs, excluding uninformative ASCII-only pairs."""
    symbols = _BYTE_TO_SYMBOL[np.frombuffer(b" " + data + b" ", np.uint8)]
    left, right = symbols[:-1], symbols[1:]
    return (left * NUM_SYMBOLS + right)[(left | right) > 1]


def _can_decode(data: bytes, encoding: str) -> bool:
    try:
        data.decode(encoding)
    except UnicodeDecodeError:
        return False
    return True


def _decode(data: bytes, preferred_encoding: str | None) -> dict[str, str] | None:
    for encoding in (
        (preferred_encoding, *ENCODINGS) if preferred_encoding else ENCODINGS
    ):
        try:
            text = data.decode(encoding)
        except UnicodeDecodeError:
            continue
        head = (
            data[:HEAD_BYTES]
            .decode(encoding, "ignore")
            .removeprefix("\N{BYTE ORDER MARK}")
        )
        return {
            "encoding": encoding,
            "text": text.removeprefix("\N{BYTE ORDER MARK}"),
            "head": head,
        }
    return None


def _convert_workbook(
    data: bytes, sheet: str | None, separator: str, parse_dates: bool
) -> dict[str, str]:
    buffer = io.StringIO()
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as workbook:
            part = _find_worksheet_part(workbook, sheet or "0")
            if part is None:
                return {"problem": f"the workbook has no tab {sheet}"}
            rows = _rows(
                workbook, part, _read_date_styles(workbook) if parse_dates else {}
            )
            csv.writer(buffer, delimiter=separator).writerows(rows)
    except _CORRUPT_FILE_ERRORS as error:
        return {"problem": f"damaged workbook: {error}"}
    return {"text": buffer.getvalue()}


def _find_worksheet_part(workbook: zipfile.ZipFile, sheet: str) -> str | None:
    """Return a worksheet's path in the archive. Sheet indexes follow the display order."""
    sheets = ElementTree.fromstring(workbook.read("xl/workbook.xml")).findall(
        "{*}sheets/{*}sheet"
    )
    if sheet.isascii() and sheet.isdigit():
        candidates = sheets[int(sheet) :]
    else:
        candidates = [entry for entry in sheets if entry.get("name") == sheet]
    if not candidates:
        return None
    relationships = ElementTree.fromstring(workbook.read("xl/_rels/workbook.xml.rels"))
    (relationship_id,) = [
        value for key, value in candidates[0].items() if key.endswith("}id")
    ]
    target = {entry.get("Id"): entry.attrib["Target"] for entry in relationships}[
        relationship_id
    ]
    return posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")


def _read_date_styles(workbook: zipfile.ZipFile) -> dict[str, date]:
    """Map the index of each date-formatted cell style to the workbook's date epoch."""
    if "xl/styles.xml" not in workbook.namelist():
        return {}
    settings = ElementTree.fromstring(workbook.read("xl/workbook.xml")).findall(
        "{*}workbookPr"
    )
    is_1904 = any(entry.get("date1904") in ("1", "true") for entry in settings)
    styles = ElementTree.fromstring(workbook.read("xl/styles.xml"))
    is_date_format = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        code = _FORMAT_LITERAL_PATTERN.sub(
            "", custom_format.get("formatCode", "")
        ).lower()
        is_date_format[custom_format.get("numFmtId")] = "d" in code or "y" in code
    return {
        str(index): date(1904, 1, 1) if is_1904 else date(1899, 12, 31)
        for index, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        if is_date_format.get(style.get("numFmtId"))
    }


def _format_serial_date(number: str, origin: date) -> str:
    """Format an Excel serial number as an ISO date, or return it unchanged if invalid."""
    try:
        days = int(float(number))
        # Excel's 1900 date system includes the nonexistent 29 February 1900.
        parsed_date = origin + timedelta(days - (origin.year < 1900 and days >= 60))
    except (ValueError, OverflowError):
        return number
    return parsed_date.isoformat() if parsed_date.year >= 1900 else number


def _rows(
    workbook: zipfile.ZipFile, part: str, epoch_by_style: Mapping[str, date]
) -> Iterator[list[str]]:
    """Yield rows up to their last non-empty cell. Empty rows and cells keep their positions."""
    has_shared_strings = "xl/sharedStrings.xml" in workbook.namelist()
    shared_strings = (
        list(map(_read_string_item, _elements(workbook, "xl/sharedStrings.xml", "si")))
        if has_shared_strings
        else []
    )
    row_no, format_date, column_number = (
        0,
        lru_cache(4096)(_format_serial_date),
        lru_cache(None)(_column_number),
    )
    for row in _elements(workbook, part, "row"):
        prev_row_no, row_no = row_no, int(row.get("r", row_no + 1))
        if row_no > _MAX_SHEET_ROWS:
            raise ValueError(f"no such row: {row_no}")
        yield from ([] for _ in range(prev_row_no + 1, row_no))
        values, col_no = {}, 0
        for cell in row:
            if cell.tag[-2:] not in ("}c", "c"):
                continue
            address = cell.get("r")
            letters = address and address.rstrip("0123456789")
            if letters and len(letters) > 3:
                raise ValueError(f"no such cell: {address}")
            col_no = (letters and column_number(letters)) or col_no + 1
            if text := _cell_text(cell, shared_strings):
                epoch = cell.get("t", "n") == "n" and epoch_by_style.get(
                    cell.get("s", "0")
                )
                values[col_no] = format_date(text, epoch) if epoch else text
        yield [
            values.get(position, "")
            for position in range(1, max(values, default=0) + 1)
        ]


def _elements(
    workbook: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the XML elements with the given tag, clearing each after use to free memory."""
    suffix = f"}}{tag}"
    with workbook.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix) or element.tag == tag:
                yield element
                element.clear()


def _cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str:
    """Read a cell, matching tags by suffix since namespace wildcards cost more than parsing."""
    cell_type, text = cell.get("t"), ""
    for child in cell:
        if cell_type == "inlineStr":
            if child.tag[-3:] in ("}is", "is"):
                text += _read_string_item(child)
        elif child.tag[-2:] in ("}v", "v"):
            raw_value = child.text or ""
            return (
                shared_strings[int(raw_value)]
                if raw_value and cell_type == "s"
                else raw_value
            )
    return text


def _read_string_item(item: ElementTree.Element) -> str:
    """Return the unescaped text of a plain string or of concatenated rich text runs."""
    if len(item) == 1 and item[0].tag.endswith("}t"):
        text = item[0].text or ""
    else:
        text_nodes = [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
        text = "".join(node.text or "" for node in text_nodes)
    if "_x00" not in text:
        return text
    return _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _column_number(letters: str) -> int:
    """Convert column letters to a one-based index: 1 for ``A``, 27 for ``AA``."""
    reversed_letters = reversed(letters.upper())
    return sum(
        (ord(letter) - 64) * 26**power for power, letter in enumerate(reversed_letters)
    )
