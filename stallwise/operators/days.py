"""Helpers for job date arguments: validation, ranges, selections and per-day values."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.errors import InputError, MissingDaysError

Day = date | str
Days = Day | Iterable[Day]

_DAY_PATTERN = re.compile(
    r"\s*(\d{4})[-/.](\d{1,2})[-/.](\d{1,2})(?:[ T].*)?\s*", re.ASCII
)


def try_day(value: Day) -> date | None:
    """Parse a date or a year-first string with an optional time. Return ``None`` if invalid."""
    if isinstance(value, date):
        return value.date() if isinstance(value, datetime) else value
    match = _DAY_PATTERN.fullmatch(str(value))
    try:
        return date(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def parse_day(value: Day) -> date:
    """Parse a date like :func:`try_day`, but raise ``InputError`` if it is invalid."""
    day = try_day(value)
    if day is None:
        raise InputError(f"not a day: {value!r}")
    return day


def listed(days: Days) -> list[Day]:
    """Convert a day, an iterable or a string like ``"['2025-08-01', '2025-08-02']"`` to a list."""
    if isinstance(days, str):
        tokens = [token.strip(" '\"") for token in days.strip(" []()").split(",")]
        return [token for token in tokens if token]
    return [days] if isinstance(days, date) else list(days)


def parse_days(days: Days) -> list[date]:
    """Return sorted, distinct dates. Raise ``InputError`` for an invalid day or empty input."""
    parsed = sorted({parse_day(day) for day in listed(days)})
    if not parsed:
        raise InputError("no days given")
    return parsed


def day_range(start: Day, end: Day) -> list[date]:
    """Return all dates from ``start`` to ``end`` inclusive. A reversed range is empty."""
    start_date = parse_day(start)
    return [
        start_date + timedelta(offset)
        for offset in range((parse_day(end) - start_date).days + 1)
    ]


def day_array(days: Iterable[date]) -> Column:
    """Build an ``array<date>`` literal from the given days."""
    return F.expr(
        "CAST(array({}) AS array<date>)".format(", ".join(f"'{day}'" for day in days))
    )


def is_in_days(column: str, days: Iterable[date]) -> Column:
    """Build a condition that checks whether a date column is in ``days``."""
    sorted_days = sorted(set(days))
    if not sorted_days:
        return F.lit(False)
    if (sorted_days[-1] - sorted_days[0]).days < len(sorted_days):
        return F.expr(
            f"{column} BETWEEN DATE '{sorted_days[0]}' AND DATE '{sorted_days[-1]}'"
        )
    return F.expr(
        "{} IN ({})".format(column, ", ".join(f"DATE '{day}'" for day in sorted_days))
    )


def explode_days(df: DataFrame, days: Days, column: str) -> DataFrame:
    """Repeat every row once per day, without a shuffle."""
    return df.withColumn(column, F.explode(day_array(parse_days(days))))


def values_by_day(
    days: Days, values: Sequence[float] | Mapping[Day, float]
) -> dict[date, float]:
    """Zip the sorted days with an equal-length list of values, or look each up in a mapping."""
    requested_days = parse_days(days)
    if not isinstance(values, Mapping):
        if len(values) != len(requested_days):
            raise InputError(f"{len(requested_days)} days but {len(values)} values")
        return dict(zip(requested_days, values, strict=True))
    daily_values = {parse_day(day): value for day, value in values.items()}
    if missing_days := [day for day in requested_days if day not in daily_values]:
        raise MissingDaysError("value", missing_days)
    return {day: daily_values[day] for day in requested_days}


def assign_day_by_position(
    position: Column, row_count: Column, start: Column, end: Column
) -> Column:
    """Return the date for a 1-based ``position``, distributing rows in order over a date range.

    The ``row_count`` rows are split evenly, and the earliest days each take one row of the
    remainder. A null or reversed range returns null.
    """
    num_days = F.when(end >= start, F.datediff(end, start) + 1)
    rows_per_day = F.floor(row_count / num_days)
    remainder = row_count % num_days
    row_index = position - 1
    large_bucket_offset = F.floor(row_index / (rows_per_day + 1))
    regular_bucket_offset = F.floor(F.try_divide(row_index - remainder, rows_per_day))
    return F.date_add(
        start, F.greatest(large_bucket_offset, regular_bucket_offset).cast("int")
    )


@dataclass(frozen=True)
class DaySelection:
    """Date filter for an import.

    ``days`` takes precedence over the ``start``/``end`` range, which takes precedence over
    ``days_back`` (ending yesterday). Invalid entries in ``days`` are skipped, but at least one
    must be valid. The range applies only if both bounds are set. With no arguments every row
    passes, including rows with a null date.
    """

    days: Days = ()
    start: Day | None = None
    end: Day | None = None
    days_back: int | None = None
    today: Day | None = None
    swap_reversed: bool = True

    def selected(self) -> list[date] | None:
        """Return the selected days in order, or ``None`` if no filter applies."""
        if entries := listed(self.days):
            valid_days = sorted(set(filter(None, map(try_day, entries))))
            if not valid_days:
                raise InputError(f"no valid day among {entries}")
            return valid_days
        if self.start is not None and self.end is not None:
            bounds = [parse_day(self.start), parse_day(self.end)]
            return day_range(*(sorted(bounds) if self.swap_reversed else bounds))
        if self.days_back is not None:
            today = parse_day(self.today or date.today())
            return day_range(today - timedelta(self.days_back), today - timedelta(1))
        return None

    def keeps(self, column: str) -> Column:
        """Build the filter condition for a date column. The result is never null."""
        days = self.selected()
        return (
            F.lit(True)
            if days is None
            else F.coalesce(is_in_days(column, days), F.lit(False))
        )


ALL_DAYS = DaySelection()
