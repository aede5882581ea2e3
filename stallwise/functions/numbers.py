"""Numeric string parsers and arithmetic helpers shared by the reports.

Each source uses its own number format, so there are several parsers with intentionally different
behaviour:

==============  =======  ======  =======  =======  ========
cell            plain    strict  loose    leading  unsigned
==============  =======  ======  =======  =======  ========
``-12.5``       -12.5    -12.5   -12.5    -12.5    12.5
``1 234,5``     null     1234.5  1234.5   1234.5   1234.5
``1.234,5``     null     null    1234.5   1234.5   1.234
``1,234,567``   null     null    0        1.234    1.234
``about 12``    null     null    12       0        12
null            null     null    0        0        0
==============  =======  ======  =======  =======  ========
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallwise.functions import ColumnOrName
from stallwise.functions.text import (
    WHITESPACE_PATTERN,
    extract_or_null,
    replace_literal,
    trimmed,
)

DIGITS = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)"

_PLAIN = rf"^{WHITESPACE_PATTERN}*(-?[0-9]+(?:\.[0-9]+)?){WHITESPACE_PATTERN}*\z"
_TIDY = r"^-?[0-9]++(?:[.,][0-9]++)?\z"
# Thousands separator: a comma if the last separator is a dot, or a dot if the last is a comma.
_THOUSANDS_MARK = r",(?=.*\.[^,.]*+\z)|\.(?=.*,[^,.]*+\z)"
_MONEY_SCALE = 10_000.0


def null_to_zero(number: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def plain_number(cell: ColumnOrName) -> Column:
    """Parse digits with an optional minus, decimal point and whitespace padding; otherwise null."""
    return extract_or_null(cell, _PLAIN).cast("double")


def strict_number(cell: ColumnOrName) -> Column:
    """Parse a plain number, also allowing spaces as thousands separators and a decimal comma."""
    return plain_number(replace_literal(replace_literal(cell, " "), ",", "."))


def loose_number(cell: ColumnOrName) -> Column:
    """Parse a number after stripping all but digits, separators and minus signs; 0 if invalid."""
    return _clean_and_parse_number(
        cell, noise=r"[^0-9,.\-]", shape=rf"(-?)({DIGITS})\z"
    )


def leading_number(cell: ColumnOrName) -> Column:
    """Parse the leading number, with an optional sign and exponent; 0 if there is none."""
    return _clean_and_parse_number(
        cell, noise=WHITESPACE_PATTERN, shape=rf"([+-]?)({DIGITS}(?:[eE][+-]?[0-9]+)?)"
    )


def unsigned_number(cell: ColumnOrName) -> Column:
    """Extract the first number, or 0. The sign is ignored because fees are booked with either."""
    digits = extract_or_null(
        replace_literal(replace_literal(cell, " "), ",", "."), r"([0-9]+(?:\.[0-9]+)?)"
    )
    return null_to_zero(digits.cast("double"))


def whole_number(cell: ColumnOrName) -> Column:
    """Parse an unsigned number and round it to an integer, with ties to even."""
    return F.rint(unsigned_number(cell)).try_cast("bigint")


def grouped_integer(cell: ColumnOrName) -> Column:
    """Parse an integer with optional comma thousands separators (``1,200``); null if invalid."""
    return extract_or_null(
        replace_literal(trimmed(cell), ","), r"^(-?[0-9]+)\z"
    ).try_cast("bigint")


def comma_decimal(cell: ColumnOrName) -> Column:
    """Parse a plain number, also allowing a decimal comma (``12,5``); null if invalid."""
    return plain_number(replace_literal(cell, ",", "."))


def _clean_and_parse_number(cell: ColumnOrName, noise: str, shape: str) -> Column:
    """Strip ``noise`` matches and thousands separators, then parse the prefix matching ``shape``.

    ``shape`` captures the sign and the digits. A 0 is prepended to the digits, so a value with no
    match parses as 0. Well-formed values skip the cleanup.
    """
    cleaned = replace_literal(
        F.regexp_replace(cell, f"(?s){noise}|{_THOUSANDS_MARK}", ""), ",", "."
    )
    extracted = F.regexp_replace(cleaned, rf"(?s)\A(?:{shape})?.*", r"$1\0$2")
    text = F.when(
        F.rlike(cell, F.lit(_TIDY)), replace_literal(cell, ",", ".")
    ).otherwise(extracted)
    return null_to_zero(text.cast("double"))


def cut(number: Column) -> Column:
    """Truncate a number to an integer; 0 for null, NaN and infinity."""
    return null_to_zero(number.try_cast("bigint"))


def round_half_away(number: ColumnOrName, places: int = 2) -> Column:
    """Round half away from zero, compensating for floating-point error.

    In floating point, ``1.005 * 3`` is slightly below 3.015. An epsilon larger than that error,
    but far smaller than any significant digit, makes such ties round correctly.
    """
    tolerance = F.abs(number) * 1e-15
    epsilon = F.signum(number) * F.greatest(tolerance, F.lit(10.0 ** -(places + 8)))
    return F.round(F.try_add(number, epsilon), places)


def money_sum(amount: ColumnOrName) -> Column:
    """Sum monetary amounts without floating-point drift from row count or order; 0 if empty.

    Amounts are summed as whole ten-thousandths, which is exact up to 9e11. The residuals are
    summed separately, so no precision is lost.
    """
    scale = F.lit(_MONEY_SCALE)
    units = F.rint(F.try_multiply(amount, scale))
    residual = F.try_subtract(amount, F.try_divide(units, scale))
    return null_to_zero(
        F.try_add(F.try_divide(F.sum(units), scale), F.sum(F.nanvl(residual, amount)))
    )


def ratio_or_zero(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient if the divisor is positive, otherwise 0."""
    return null_to_zero(F.try_divide(dividend, F.greatest(divisor, F.lit(0))))


def days_of_cover(stock: ColumnOrName, daily_sales: ColumnOrName) -> Column:
    """Return the number of full days of stock cover; 0 if there are no sales."""
    return cut(F.try_divide(stock, daily_sales))


def finite_or(number: Column, fallback: Column | float | None) -> Column:
    """Replace null, NaN and infinite values with ``fallback``."""
    return F.when(F.abs(number) < math.inf, number).otherwise(fallback)
