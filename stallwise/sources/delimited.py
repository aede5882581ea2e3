"""Split delimited text into rows and cells with Spark expressions.

Spark's CSV reader takes one separator, one quoting mode and one header per read. Small
files vary in all three, so they are parsed here instead, allowing mixed dialects in one scan.

A quote opens only at the start of a cell, and may enclose separators, doubled quotes and line
breaks. The patterns never backtrack, so their cost is linear in the length of the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallwise.functions import ColumnOrName
from stallwise.functions.text import null_to_empty, replace_literal

NOT_UTF8_ERROR = "not UTF-8 text"
MALFORMED_QUOTES_ERROR = "broken quotes"

# In these patterns, SEP is a placeholder for the file's separator.
_QUOTED_CELL = r'"(?:[^"]++|"")*+"'
_CELL_CHAR = r"[^SEP\r\n]"
_VALID_QUOTES = rf'(?<!{_CELL_CHAR}){_QUOTED_CELL}(?!{_CELL_CHAR})|(?<={_CELL_CHAR})"'
_RECORD = rf'(?:[^"\r\n]++|{_VALID_QUOTES})*+'
_LINE_END = r"(?:\r\n|\n|\r|\z)"
_CELL = rf"({_QUOTED_CELL}|[^SEP]*+)[SEP]"


def decode_utf8(file_bytes: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, stripping any byte-order mark. Return null for invalid UTF-8."""
    bom = F.lit("\N{BYTE ORDER MARK}".encode())
    without_bom = F.when(F.startswith(file_bytes, bom), F.substr(file_bytes, F.lit(4)))
    return F.try_validate_utf8(F.coalesce(without_bom, file_bytes).cast("string"))


def records(text: ColumnOrName, separator: Column) -> Column:
    """Split text into records, including blank ones. A trailing line ending adds no record.

    A row with malformed quotes and all text after it are returned as one final record.
    """
    pattern = rf"(?s)(?!\z)({_RECORD}(?={_LINE_END})|.+){_LINE_END}"
    return F.regexp_extract_all(text, substitute_separator(pattern, separator), 1)


def lines(text: ColumnOrName) -> Column:
    """Split text into lines, treating quotes as ordinary characters."""
    return F.regexp_extract_all(text, F.lit(rf"(?!\z)([^\r\n]*+){_LINE_END}"), 1)


def is_well_quoted(text: ColumnOrName, separator: Column) -> Column:
    """Check that every opening quote has a closing quote at the end of its cell."""
    return F.rlike(
        text, substitute_separator(rf'\A(?:[^"]++|{_VALID_QUOTES})*+\z', separator)
    )


def mask_quoted_cells(text: ColumnOrName, separator: Column) -> Column:
    """Replace each quoted cell with a placeholder letter. Assumes valid quoting."""
    return F.regexp_replace(
        text, substitute_separator(_VALID_QUOTES, separator), F.lit("q")
    )


def all_well_quoted(all_records: ColumnOrName, separator: Column) -> Column:
    """Check quoting in the output of :func:`records`. Only the last record can be malformed."""
    return is_well_quoted(
        null_to_empty(F.try_element_at(all_records, F.lit(-1))), separator
    )


def cells(
    record: ColumnOrName, separator: Column, quoting: Column | bool = True
) -> Column:
    """Split a record into unquoted cells. Records without quotes use a plain split."""

    def unquote_cell(cell: Column) -> Column:
        inner = F.regexp_extract(cell, r'(?s)"(.*)"', 1)
        return F.when(
            F.startswith(cell, F.lit('"')), replace_literal(inner, '""', '"')
        ).otherwise(cell)

    raw_cells = F.regexp_extract_all(
        F.concat(record, separator), substitute_separator(_CELL, separator), 1
    )
    plain_cells = F.split(record, substitute_separator("SEP", separator))
    has_quotes = F.contains(record, F.lit('"')) & quoting
    return F.when(has_quotes, F.transform(raw_cells, unquote_cell)).otherwise(
        plain_cells
    )


def header_record() -> Column:
    """Return the element of ``records`` at ``start_row``, or null if the file is too short."""
    return F.expr("get(records, greatest(start_row, 1) - 1)")


def body_records() -> Column:
    """Return the elements of ``records`` after ``start_row``."""
    return F.expr("slice(records, greatest(start_row, 1) + 1, array_size(records))")


def substitute_separator(pattern: str, separator: Column) -> Column:
    """Replace the SEP placeholder in a regex with each row's escaped separator."""
    return F.replace(F.lit(pattern), F.lit("SEP"), F.concat(F.lit("\\"), separator))
