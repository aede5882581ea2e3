"""Daily mean delivery times, which determine each day's tariff."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.errors import MissingDaysError
from stallwise.functions.dates import day_of, to_local_date
from stallwise.functions.numbers import money_sum, plain_number, unsigned_number
from stallwise.operators.columns import require_columns, with_computed_columns
from stallwise.operators.days import Days, listed, parse_day
from stallwise.operators.small import collect_settings_rows
from stallwise.plans.logistics.accruals import filter_delivery_accruals

SHEET_TIMEZONE = "Asia/Taipei"
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Maximum number of days collected to the driver (more than a century).
MAX_DAYS = 50_000


def average_manual_hours(
    delivery_hours: DataFrame, zone: str = SHEET_TIMEZONE
) -> DataFrame:
    """Compute ``day_hours`` per local day as the rounded mean of manually entered whole hours."""
    require_columns(delivery_hours, ["day_ms", "avg_hours"], "delivery_hours")
    entries = delivery_hours.select(
        to_local_date(F.col("day_ms"), zone).alias("hours_day"),
        plain_number("avg_hours").try_cast("bigint").alias("hours"),
    )
    return (
        entries.dropna()
        .groupBy("hours_day")
        .agg(
            F.expr("count(*) AS entry_count"),
            F.expr("bigint(round(avg(hours))) AS day_hours"),
        )
    )


def average_accrual_hours(accruals: DataFrame) -> DataFrame:
    """Compute mean ``day_hours`` per accepted day from delivery accruals, rounding half to even."""
    count = F.count("*")
    return (
        _extract_delivery_times(accruals)
        .groupBy("hours_day")
        .agg(
            count.alias("accrual_count"),
            (money_sum("hours") / count).alias("mean_hours"),
        )
        .selectExpr("*", "try_cast(rint(mean_hours) AS bigint) AS day_hours")
    )


def estimate_hour_quantiles(
    accruals: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Estimate delivery time quantiles per accepted day using bounded-size sketches."""
    daily_quantiles = (
        _extract_delivery_times(accruals)
        .groupBy("hours_day")
        .agg(
            F.expr("count(*) AS accrual_count"),
            F.percentile_approx("hours", list(quantiles.values())).alias("found"),
        )
    )
    quantile_columns = [
        F.get("found", i).alias(name) for i, name in enumerate(quantiles)
    ]
    return daily_quantiles.select("hours_day", "accrual_count", *quantile_columns)


def collect_hours_by_day(
    daily_hours: DataFrame, days: Days | None = None
) -> dict[date, int]:
    """Collect delivery hours for all days, or for the requested ``days`` in the given order.

    Raises :class:`MissingDaysError` listing any requested days that have no hours.
    """
    pairs = daily_hours.select("hours_day", "day_hours")
    hours_by_day = dict(
        sorted(collect_settings_rows(pairs, MAX_DAYS, "days with delivery hours"))
    )
    if days is None:
        return hours_by_day
    requested_days = [parse_day(day) for day in listed(days)]
    if missing := [
        day for day in dict.fromkeys(requested_days) if day not in hours_by_day
    ]:
        raise MissingDaysError("delivery hours", missing)
    return {day: hours_by_day[day] for day in requested_days}


def _extract_delivery_times(accruals: DataFrame) -> DataFrame:
    delivery_times = with_computed_columns(
        filter_delivery_accruals(accruals, ["accepted_on", "avg_hours"]),
        hours_day=day_of("accepted_on"),
        hours=unsigned_number("avg_hours"),
    )
    return delivery_times.filter("hours_day IS NOT NULL AND hours > 0")
