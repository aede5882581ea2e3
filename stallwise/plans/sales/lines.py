"""Helpers for parsing and filtering raw order lines."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.functions.dates import day_of
from stallwise.functions.numbers import null_to_zero, plain_number
from stallwise.functions.text import equals_trimmed
from stallwise.operators.columns import require_columns, with_computed_columns
from stallwise.operators.days import is_in_days
from stallwise.operators.evolution import drop_added_columns
from stallwise.sinks.tables import prune_partitions

# The status that the marketplace exports for a cancelled line.
CANCELLED_STATUS = "已取消"


def units() -> Column:
    """Return a line's demand in units: ``qty`` parsed as a plain number, defaulting to 0."""
    return null_to_zero(plain_number("qty"))


def is_not_cancelled() -> Column:
    """Return a predicate that matches non-cancelled lines, including those without a status."""
    return ~equals_trimmed("status", CANCELLED_STATUS)


def filter_dated_lines(
    order_lines: DataFrame,
    required_columns: Sequence[str],
    days: Collection[date] | None = None,
) -> DataFrame:
    """Check ``required_columns`` and keep lines with a valid ``order_day``, in ``days`` if set."""
    require_columns(order_lines, ["processed_at", *required_columns], "order_lines")
    pruned_lines = prune_partitions(drop_added_columns(order_lines), days)
    lines = with_computed_columns(pruned_lines, order_day=day_of("processed_at"))
    return lines.filter(
        F.isnotnull("order_day") if days is None else is_in_days("order_day", days)
    )
