"""Sales velocity: window sums, peak daily sales and the daily sales estimates derived from them.

Velocity measures demand, so cancelled order lines are included. Keys are compared without
normalisation, and null is treated as a regular key value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.errors import InputError, MissingColumnsError
from stallwise.functions.numbers import cut
from stallwise.operators.columns import named, quoted, require_columns
from stallwise.operators.days import Day, Days
from stallwise.operators.joins import join_null_safe
from stallwise.operators.lookback import (
    LookbackSpec,
    aggregate_daily_totals,
    sum_column,
)
from stallwise.plans.sales.lines import filter_dated_lines, units
from stallwise.workspace import checkpoint

WINDOWS = (7, 14, 28, 60, 90)
PEAK_LOOKBACK_DAYS = 28
PRODUCT_KEYS = ("product_id",)

# Manually chosen weights for the window averages, keyed by window length.
WINDOW_WEIGHTS = {7: 0.4, 14: 0.3, 28: 0.15, 60: 0.1, 90: 0.05}


@dataclass(frozen=True)
class VelocityConfig:
    """Window lengths, number of top windows used in the estimate, and peak lookback in days."""

    windows: Sequence[int] = WINDOWS
    top_windows: int = 3
    peak_days: int = PEAK_LOOKBACK_DAYS


DEFAULT_VELOCITY_CONFIG = VelocityConfig()


def extract_demand(
    order_lines: DataFrame, keys: Sequence[str], days: Days, lookback: LookbackSpec
) -> DataFrame:
    """Select the keys, ``day`` and units (``value``) of the order lines in the lookback range.

    Also accepts the output of :func:`materialize_daily_demand` in place of order lines.
    """
    if {"day", "value", "rows"} <= set(order_lines.columns):
        return order_lines.select(*map(quoted, keys), "day", "value", "rows")
    lines = filter_dated_lines(order_lines, [*keys, "qty"], lookback.needed_days(days))
    return lines.select(
        *map(quoted, keys), F.expr("order_day AS day"), units().alias("value")
    )


def materialize_daily_demand(
    order_lines: DataFrame,
    keys: Sequence[str],
    days: Days,
    rules: VelocityConfig = DEFAULT_VELOCITY_CONFIG,
) -> DataFrame:
    """Checkpoint daily totals so velocity can be computed by any of the keys without a rescan."""
    lookback = LookbackSpec(rules.windows, rules.peak_days)
    return checkpoint(
        aggregate_daily_totals(extract_demand(order_lines, keys, days, lookback), keys)
    )


def compute_sales_metrics(
    order_lines: DataFrame, keys: Sequence[str], days: Days, lookback: LookbackSpec
) -> DataFrame:
    """Compute the lookback metrics for units sold, per key and ``target_day``."""
    return lookback.measure(
        extract_demand(order_lines, keys, days, lookback), keys, days
    )


def sum_sales_by_window(
    order_lines: DataFrame,
    days: Days,
    keys: Sequence[str] = PRODUCT_KEYS,
    windows: Sequence[int] = WINDOWS,
) -> DataFrame:
    """Sum units per key over each window ending on a target day, as ``sum_<w>``."""
    return compute_sales_metrics(order_lines, keys, days, LookbackSpec(windows))


def compute_peak_sales(
    order_lines: DataFrame,
    days: Days,
    keys: Sequence[str] = PRODUCT_KEYS,
    lookback_days: int = PEAK_LOOKBACK_DAYS,
) -> DataFrame:
    """Compute peak daily sales per key, in whole units, over the lookback ending on a target day."""
    peaks = compute_sales_metrics(
        order_lines, keys, days, LookbackSpec([lookback_days], peak_days=lookback_days)
    )
    return peaks.select(*map(quoted, keys), "target_day", _max_daily_sales())


def get_highest_peak(
    order_lines: DataFrame,
    day: Day,
    keys: Sequence[str] = PRODUCT_KEYS,
    lookback_days: int = PEAK_LOOKBACK_DAYS,
) -> DataFrame:
    """Return the key and ``peak_day`` with the most units. Ties go to the smallest key and day."""
    key_columns = [quoted(key) for key in keys]
    daily_totals = aggregate_daily_totals(
        extract_demand(order_lines, keys, day, LookbackSpec([lookback_days])), keys
    )
    highest_peak = daily_totals.orderBy(F.desc("value"), *key_columns, "day").limit(1)
    return highest_peak.withColumnsRenamed({"day": "peak_day", "value": "peak"}).select(
        *key_columns, "peak_day", _max_daily_sales()
    )


def weighted_estimate(
    window_sums: DataFrame,
    weights: Mapping[int, float],
    windows: Sequence[int] = WINDOWS,
) -> Column:
    """Return the weighted sum of the window averages.

    Missing weights default to 1. Windows without a column in ``window_sums`` are skipped.
    """
    terms = [
        f"{float(weights.get(window, 1))!r}D * {sum_column(window)} / {window}"
        for window in windows
        if sum_column(window) in window_sums.columns
    ]
    if not terms:
        raise MissingColumnsError("the window sums", map(sum_column, windows))
    return F.expr(" + ".join(terms))


def with_dynamic_estimate(
    window_sums: DataFrame, rules: VelocityConfig = DEFAULT_VELOCITY_CONFIG
) -> DataFrame:
    """Add ``top_windows`` and ``daily_sales``, the estimate that the stock plans use.

    Selects the windows with the highest averages, breaking ties by their configured order. Each
    contributes its average times its share of their total, rounded down to whole units. Favouring
    the top windows keeps out-of-stock days from biasing the estimate downwards.
    """
    require_columns(window_sums, map(sum_column, rules.windows), "the window sums")
    if rules.top_windows < 1:
        raise InputError("top_windows must be at least 1")
    entries = ", ".join(
        f"struct({sum_column(window)} / {window}D AS mean, {-index} AS tie, {window} AS days)"
        for index, window in enumerate(rules.windows)
    )
    top_entries = [
        f"_ranked[{n}]" for n in range(min(rules.top_windows, len(rules.windows)))
    ]
    total_sql = " + ".join(f"{entry}.mean" for entry in top_entries)
    weighted_sum_sql = " + ".join(
        f"floor({entry}.mean * ({entry}.mean / ({total_sql})))" for entry in top_entries
    )
    ranked = window_sums.withColumn(
        "_ranked", F.expr(f"sort_array(array({entries}), false)")
    )
    estimate_columns = {
        "top_windows": F.concat_ws(
            ",", *[F.expr(f"{entry}.days") for entry in top_entries]
        ),
        "daily_sales": F.expr(f"IF({total_sql} > 0, {weighted_sum_sql}, 0L)"),
    }
    return ranked.withColumns(estimate_columns).drop("_ranked")


def compute_sales_velocity(
    order_lines: DataFrame,
    days: Days,
    keys: Sequence[str] = PRODUCT_KEYS,
    rules: VelocityConfig = DEFAULT_VELOCITY_CONFIG,
) -> DataFrame:
    """Compute window sums, ``daily_sales`` and ``max_daily_sales`` per key and ``target_day``."""
    lookback = LookbackSpec(rules.windows, rules.peak_days)
    return _with_velocity(
        compute_sales_metrics(order_lines, keys, days, lookback), rules
    )


def summarise_sales(
    order_lines: DataFrame,
    days: Days,
    keys: Sequence[str] = ("seller_code", "product_id"),
    pooled_over: Sequence[str] = ("seller_code",),
    rules: VelocityConfig = DEFAULT_VELOCITY_CONFIG,
) -> DataFrame:
    """Return window sums per key, with velocity aggregated across the ``pooled_over`` columns.

    Seller codes change while the product stays the same, so by default velocity is computed per
    product across all its codes. The order lines are read once for both aggregation levels.
    """
    lookback = LookbackSpec(rules.windows, rules.peak_days)
    velocity_keys = [key for key in keys if key not in pooled_over]
    daily_totals = aggregate_daily_totals(
        extract_demand(order_lines, keys, days, lookback), keys
    )
    window_sums = LookbackSpec(rules.windows).measure(daily_totals, keys, days)
    velocity = _with_velocity(
        lookback.measure(daily_totals, velocity_keys, days), rules
    )
    sum_columns = [sum_column(window) for window in rules.windows]
    summary = join_null_safe(
        window_sums, velocity.drop(*sum_columns), [*velocity_keys, "target_day"]
    )
    return summary.select(
        "target_day", *map(quoted, keys), *sum_columns, "daily_sales", "max_daily_sales"
    )


def backtest_estimates(
    order_lines: DataFrame,
    days: Days,
    weights: Mapping[int, float] = WINDOW_WEIGHTS,
    rules: VelocityConfig = DEFAULT_VELOCITY_CONFIG,
) -> DataFrame:
    """Score each estimate of daily sales against the mean of the week after each target day."""
    lookback = LookbackSpec(sorted({7, *rules.windows}), days_ahead=7)
    window_sums = compute_sales_metrics(
        order_lines.filter("product_id IS NOT NULL"), PRODUCT_KEYS, days, lookback
    )
    estimates = named(
        dynamic=F.expr("double(daily_sales)"),
        weighted=weighted_estimate(window_sums, weights, rules.windows),
        last_week=F.expr("sum_7 / 7"),
    )
    predictions = (
        with_dynamic_estimate(window_sums, rules)
        .select("target_day", F.expr("sum_ahead / 7 AS actual"), *estimates)
        .unpivot(["target_day", "actual"], None, "estimator", "estimate")
    )
    return predictions.groupBy("target_day", "estimator").agg(
        F.expr("count(*) AS product_count"),
        F.expr("sum(estimate) AS estimate_sum"),
        F.expr("sum(actual) AS actual_sum"),
        F.expr("avg(abs(estimate - actual)) AS mean_abs_error"),
    )


def _with_velocity(metrics: DataFrame, rules: VelocityConfig) -> DataFrame:
    estimated = with_dynamic_estimate(metrics, rules)
    return estimated.select("*", _max_daily_sales()).drop("peak", "top_windows")


def _max_daily_sales() -> Column:
    return cut(F.col("peak")).alias("max_daily_sales")
