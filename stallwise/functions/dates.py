"""Date parsing, epoch conversion and formatting, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallwise.functions import ColumnOrName
from stallwise.functions.text import extract_or_null, replace_literal, trimmed

_MONTH_DAY_PATTERN = r"[-/.][0-9]{1,2}[-/.][0-9]{1,2}"
# Year 0000 is matched but not captured, so it stops the search and yields null.
_YEAR_FIRST_PATTERN = rf"0000{_MONTH_DAY_PATTERN}|([0-9]{{4}}{_MONTH_DAY_PATTERN})"
_DAY_FIRST_PATTERN = r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z"

# Inclusive bounds of years 1 to 9999, in epoch milliseconds.
_MIN_EPOCH_MS = -62_135_596_800_000
_MAX_EPOCH_MS = 253_402_300_799_999


def day_of(cell: ColumnOrName) -> Column:
    """Extract the first year-month-day date separated by ``-``, ``/`` or ``.``; null if none."""
    return replace_literal(
        replace_literal(extract_or_null(cell, _YEAR_FIRST_PATTERN), "/", "-"), ".", "-"
    ).try_cast("date")


def any_day(cell: ColumnOrName) -> Column:
    """Parse a date like :func:`day_of`, also accepting ``dd.MM.yyyy`` and epoch timestamps.

    Numbers are read as milliseconds if >= 10^12, or seconds if >= 10^9, and yield the UTC date.
    """
    text = trimmed(cell)
    epoch = extract_or_null(text, r"^([0-9]+)(?:\.0)?\z").cast("double")
    return F.coalesce(
        day_of(F.regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1")),
        F.when(epoch >= 1e9, epoch_to_date(epoch)),
    )


def epoch_to_date(epoch: Column, zone: str = "UTC") -> Column:
    """Convert an epoch timestamp (milliseconds if >= 10^12, otherwise seconds) to a date."""
    return to_local_date(F.when(epoch >= 1e12, epoch).otherwise(epoch * 1000.0), zone)


def to_local_date(epoch_ms: Column, zone: str) -> Column:
    """Convert epoch milliseconds to a date in ``zone``; null outside years 1 to 9999."""
    millis = F.when(epoch_ms.between(_MIN_EPOCH_MS, _MAX_EPOCH_MS), F.floor(epoch_ms))
    utc_ts = F.timestamp_add(
        "MILLISECOND", millis, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ts).cast("date")


def midnight_ms(day: ColumnOrName, zone: str) -> Column:
    """Return the start of the day in ``zone`` as epoch milliseconds."""
    zero = F.lit(0)
    start = F.make_timestamp(
        F.year(day), F.month(day), F.day(day), zero, zero, zero, F.lit(zone)
    )
    return F.unix_millis(start)


def format_iso_date(day: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return F.call_function("string", day)


def format_iso_month(day: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring(format_iso_date(day), 1, 7)


def slash_day(day: ColumnOrName) -> Column:
    """Format a date as ``yyyy/M/d``, the key format used by shared sheets."""
    slash = F.lit("/")
    return F.concat(F.year(day), slash, F.month(day), slash, F.day(day))


def dotted_to_iso(cell: ColumnOrName) -> Column:
    """Reformat a string like ``20.08.2025`` as ``2025-08-20``, leaving other formats unchanged."""
    return F.regexp_replace(cell, r"^([^.\-]*)\.([^.\-]*)\.([^.\-]*)\z", "$3-$2-$1")
