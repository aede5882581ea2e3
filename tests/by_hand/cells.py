"""Reference implementations for parsing individual cell values."""

from __future__ import annotations

import hashlib
import re
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq

NUMBER = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)"


def read_stored_rows(data_dir: str, table: str, **filters: str) -> list[dict]:
    """Return the table rows matching the equality filters, sorted by the first column."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    filtered_rows = [
        row
        for row in rows
        if all(row[name] == value for name, value in filters.items())
    ]
    return sorted(filtered_rows, key=lambda row: next(iter(row.values())))


def md5(cells: list, separator: str, null_text: str = "") -> str:
    text = separator.join(null_text if cell is None else str(cell) for cell in cells)
    return hashlib.md5(text.encode()).hexdigest()


def day(cell: str | None) -> date | None:
    match = re.search(r"([0-9]{4})[-/.]([0-9]{1,2})[-/.]([0-9]{1,2})", cell or "")
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def plain(cell: str | None) -> float | None:
    text = (cell or "").strip()
    return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None


def strict(cell: str | None) -> float | None:
    return plain((cell or "").replace(" ", "").replace(",", "."))


def loose(cell: str | None) -> float:
    text = _normalize_decimal_separator(re.sub(r"[^0-9,.-]", "", cell or ""))
    return float(text) if re.fullmatch(f"-?{NUMBER}", text) else 0.0


def leading(cell: str | None) -> float:
    match = re.match(
        rf"[+-]?{NUMBER}([eE][+-]?[0-9]+)?",
        _normalize_decimal_separator("".join((cell or "").split())),
    )
    return float(match[0]) if match else 0.0


def unsigned(cell: str | None) -> float:
    match = re.search(r"[0-9]+([.,][0-9]+)?", (cell or "").replace(" ", ""))
    return float(match[0].replace(",", ".")) if match else 0.0


def clean_id(cell: str | None) -> str | None:
    text = (cell or "").strip()
    is_number = re.fullmatch(rf"[+-]?{NUMBER}([eE][+-]?[0-9]+)?", text)
    return str(int(Decimal(text))) if is_number else text or None


def _normalize_decimal_separator(text: str) -> str:
    if "," in text and "." in text:
        text = text.replace("." if text.rfind(",") > text.rfind(".") else ",", "")
    return text.replace(",", ".")
