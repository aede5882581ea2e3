"""Weekly demand forecasting from trailing sales windows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.functions.keys import clean_id
from stallwise.models.linear import (
    Weights,
    fit_least_absolute_error,
    fit_least_squares,
    load_weights,
    save_weights,
    weighted_sum_sql,
)
from stallwise.operators.columns import with_computed_columns
from stallwise.operators.days import Day, Days, parse_day
from stallwise.operators.lookback import LookbackSpec, sum_column
from stallwise.plans.sales.lines import filter_dated_lines
from stallwise.plans.sales.speed import PRODUCT_KEYS, WINDOWS, compute_sales_metrics
from stallwise.workspace import checkpoint

DAYS_PER_WEEK = 7

# The forecast is a weighted sum over these lookback windows, each scaled to a weekly rate.
FORECAST_WINDOWS = (7, 14, 28, 56)
BASELINE_DAYS = 90

# With little history, the forecast shrinks toward the mean of the 14-day and 28-day averages.
PRIOR = {"sum_14": 0.5, "sum_28": 0.5}
PRIOR_STRENGTH = 20.0


def train_window_weights(
    order_lines: DataFrame, days: Days, path: str, windows: Sequence[int] = WINDOWS
) -> int:
    """Fit and save the window-average weights that best predict the next week's daily sales.

    Returns the number of training examples, one per product and target day.
    """
    lines = order_lines.filter("product_id IS NOT NULL")
    examples = compute_sales_metrics(
        lines, PRODUCT_KEYS, days, LookbackSpec(windows, days_ahead=DAYS_PER_WEEK)
    )
    features = {
        str(window): f"{sum_column(window)} * {DAYS_PER_WEEK} / {window}"
        for window in windows
    }
    weights, example_count = fit_least_squares(examples, features, "sum_ahead")
    save_weights(order_lines.sparkSession, weights, path)
    return example_count


def load_window_weights(spark: SparkSession, path: str) -> dict[int, float]:
    """Load trained weights keyed by window length, for the weighted daily sales estimate."""
    return {int(window): weight for window, weight in load_weights(spark, path).items()}


def get_training_days(order_lines: DataFrame, last_day: date) -> list[date]:
    """Return the day before each week that has sales and complete lookback windows.

    Weeks are counted back from ``last_day``. If none has complete windows, all are used.
    """
    dated_lines = filter_dated_lines(order_lines, ()).filter(
        F.col("order_day") <= last_day
    )
    ages = dated_lines.select(F.datediff(F.lit(last_day), "order_day").alias("age"))
    max_age_by_week = dict(
        ages.groupBy(F.expr(f"age DIV {DAYS_PER_WEEK} + 1")).max("age").collect()
    ) or {1: 0}
    history_days = max(max_age_by_week.values()) + 1
    complete_weeks = [
        week
        for week in max_age_by_week
        if week * DAYS_PER_WEEK + max(FORECAST_WINDOWS) <= history_days
    ]
    return sorted(
        last_day - timedelta(DAYS_PER_WEEK * week)
        for week in complete_weeks or max_age_by_week
    )


def train_forecast(order_lines: DataFrame, last_day: Day) -> Weights:
    """Fit the weekly forecast on all complete weeks up to ``last_day``, ignoring later lines.

    The features are past units sold and order line counts, which are robust to bulk orders. The
    fit minimizes absolute error, so a bulk order in the label does not dominate it either.
    """
    target_days = get_training_days(order_lines, parse_day(last_day))
    examples = checkpoint(
        _build_weekly_examples(order_lines, target_days, FORECAST_WINDOWS)
    )
    return fit_least_absolute_error(
        examples, _build_forecast_features(), "sum_ahead", PRIOR_STRENGTH, PRIOR
    )


def forecast_week(order_lines: DataFrame, last_day: Day, weights: Weights) -> DataFrame:
    """Return forecast, long-term baseline and actual units for the week after ``last_day``."""
    examples = _build_weekly_examples(
        order_lines, last_day, [*FORECAST_WINDOWS, BASELINE_DAYS]
    )
    return examples.selectExpr(
        "product_key",
        "sum_ahead AS actual_units",
        f"{sum_column(BASELINE_DAYS)} * {DAYS_PER_WEEK} / {BASELINE_DAYS} AS baseline_units",
        f"greatest(0D, {weighted_sum_sql(_build_forecast_features(), weights)}) AS forecast_units",
    )


def _build_forecast_features() -> dict[str, str]:
    return {
        f"{metric}_{window}": f"{metric}_{window} * {DAYS_PER_WEEK} / {window}"
        for metric in ("sum", "count")
        for window in FORECAST_WINDOWS
    }


def _build_weekly_examples(
    order_lines: DataFrame, target_days: Days, windows: Sequence[int]
) -> DataFrame:
    keyed_lines = with_computed_columns(order_lines, product_key=clean_id("product_id"))
    lookback = LookbackSpec(windows, days_ahead=DAYS_PER_WEEK, count_rows=True)
    return compute_sales_metrics(
        keyed_lines.filter("product_key IS NOT NULL"),
        ["product_key"],
        target_days,
        lookback,
    )
