"""Whitespace and blank-value helpers.

Exports pad values with non-breaking spaces, which ``trim`` does not remove.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallwise.functions import ColumnOrName

# Horizontal and vertical whitespace, as a regex character class and as literal characters.
WHITESPACE_PATTERN = r"[\h\v]"
WHITESPACE_CHARS = "\t\n\v\f\r" + "".join(
    filter(str.isspace, map(chr, range(0x20, 0x3001)))
)


def trimmed(cell: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace."""
    return F.btrim(cell, F.lit(WHITESPACE_CHARS))


def matches(cell: ColumnOrName, pattern: str) -> Column:
    """Return whether the value contains a match for ``pattern``. Null input returns false."""
    return F.coalesce(F.rlike(cell, F.lit(pattern)), F.lit(False))


def is_filled(cell: ColumnOrName) -> Column:
    """Return whether the value contains a non-whitespace character."""
    return matches(cell, r"[^\h\v]")


def equals_trimmed(cell: ColumnOrName, text: str) -> Column:
    """Return whether the value equals ``text``, ignoring padding. Null input returns false."""
    return matches(cell, rf"^{WHITESPACE_PATTERN}*\Q{text}\E{WHITESPACE_PATTERN}*\z")


def null_to_empty(cell: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(cell, F.lit(""))


def empty_to_null(cell: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.nullif(cell, F.lit(""))


def replace_literal(cell: ColumnOrName, old: str, new: str = "") -> Column:
    """Replace every occurrence of the literal string ``old`` with ``new``."""
    return F.replace(cell, F.lit(old), F.lit(new))


def extract_or_null(cell: ColumnOrName, pattern: str) -> Column:
    """Extract the first capture group of the first match, or null if it is missing or empty.

    This keeps malformed strings out of downstream casts, where Spark would throw even inside
    ``try_cast``.
    """
    return empty_to_null(F.regexp_extract(cell, pattern, 1))
