"""Number formatting for display and spreadsheet exports."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallwise.functions.numbers import finite_or, round_half_away
from stallwise.functions.text import null_to_empty, replace_literal

# A double has at most 340 digits after the decimal point.
_FULL_PRECISION_FORMAT = "0." + "#" * 340


@dataclass(frozen=True)
class NumberFormat:
    """Metric display format: ``NumberFormat(suffix="₽")`` renders ``12,345.60₽``."""

    decimals: int = 2
    thousands: bool = True
    prefix: str = ""
    suffix: str = ""

    def text(self, number: Column) -> Column:
        """Format the number, returning an empty string if it is null or not finite."""
        rounded = round_half_away(finite_or(number.cast("double"), None), self.decimals)
        formatted = F.format_number(rounded, self.decimals)
        if not self.thousands:
            formatted = replace_literal(formatted, ",")
        return null_to_empty(
            F.concat(F.lit(self.prefix), formatted, F.lit(self.suffix))
        )


COUNT_FORMAT = NumberFormat(decimals=0, thousands=False)


def shortest_number(number: Column) -> Column:
    """Convert to a variant that prints without an exponent or trailing zeros: ``1098``, ``12.5``.

    Returns null unless the number is finite.
    """
    magnitude = F.abs(number)
    # The first two branches are fast paths that avoid slow pattern formatting for most values.
    return (
        F.when(
            (F.rint(number) == number) & (magnitude < 1e15),
            number.cast("bigint").cast("variant"),
        )
        .when((magnitude >= 1e-3) & (magnitude < 1e7), number.cast("variant"))
        .when(magnitude < math.inf, F.parse_json(shortest_text(number)))
    )


def shortest_text(number: Column) -> Column:
    """Format a number without an exponent or trailing zeros; null unless it is finite."""
    without_negative_zero = finite_or(number, None) + 0.0
    return F.call_function(
        "format_number", without_negative_zero, F.lit(_FULL_PRECISION_FORMAT)
    )
