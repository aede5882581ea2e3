"""Join key normalization and row hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallwise.functions import ColumnOrName
from stallwise.functions.numbers import DIGITS
from stallwise.functions.text import (
    WHITESPACE_PATTERN,
    empty_to_null,
    extract_or_null,
    replace_literal,
    trimmed,
)

BARCODE_PREFIX = "OZN"
UNIT_SEPARATOR = "\x1f"


def clean_id(cell: ColumnOrName) -> Column:
    """Normalize ids that spreadsheets stored as floats: ``123.0`` to ``123``, ``1.2e3`` to ``1200``.

    Other ids are only trimmed, and blank ids become null. Decimal arithmetic avoids precision
    loss on long ids.
    """
    text = trimmed(cell)
    numeric_text = extract_or_null(
        text, rf"^([+-]?{DIGITS}(?:[eE][+-]?[0-9]{{1,3}})?)\z"
    )
    number = numeric_text.try_cast("decimal(38,16)")
    integer_part = (number - number % 1).cast("decimal(38,0)").cast("string")
    return F.coalesce(
        extract_or_null(cell, r"^0*([0-9]+)(?:\.[0-9]*)?\z"),
        integer_part,
        empty_to_null(text),
    )


def clean_text(cell: ColumnOrName) -> Column:
    """Remove non-breaking spaces and trim whitespace; null if the result is empty."""
    return empty_to_null(trimmed(replace_literal(cell, "\xa0")))


def warehouse_key(name: ColumnOrName) -> Column:
    """Build a warehouse join key: uppercase, collapse whitespace and map Ё to Е."""
    normalized = F.trim(F.regexp_replace(name, f"{WHITESPACE_PATTERN}+", " "))
    return empty_to_null(replace_literal(F.upper(normalized), "Ё", "Е"))


def barcode_product_id(barcode: ColumnOrName) -> Column:
    """Extract the product id by removing the first ``BARCODE_PREFIX`` and all double quotes."""
    return replace_literal(
        F.regexp_replace(barcode, f"(?s)^(.*?){BARCODE_PREFIX}", "$1"), '"'
    )


def row_hash(
    cells: Sequence[ColumnOrName], separator: str = "|", null_text: str = ""
) -> Column:
    """Return the MD5 hex digest of the values, cast to strings and joined by ``separator``."""
    null_placeholder = F.lit(null_text)
    string_cols = [
        F.coalesce(F.call_function("string", cell), null_placeholder) for cell in cells
    ]
    return F.md5(F.concat_ws(separator, *string_cols))


def run_on_hash(cells: Sequence[ColumnOrName]) -> Column:
    """Return the hash used for advertising rows, with no separator and ``None`` for nulls.

    ("1", "23") and ("12", "3") collide, so merges store this hash but match on the source columns.
    """
    return row_hash(cells, separator="", null_text="None")
