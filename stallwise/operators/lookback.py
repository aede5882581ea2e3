"""Rolling sums over trailing calendar windows, computed for many target days in one pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.errors import InputError
from stallwise.operators.columns import quoted
from stallwise.operators.days import Days, day_array, is_in_days, parse_days


def sum_column(window: int) -> str:
    """Return the name of the column that holds the sum over ``window`` days."""
    return f"sum_{window}"


def aggregate_daily_totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``value`` and ``rows`` by key and ``day``, leaving at most one row per key and day."""
    count_sql = "sum(rows)" if "rows" in df.columns else "count(*)"
    totals = F.expr(f"{_rounded_sum_sql('value')} AS value"), F.expr(
        f"{count_sql} AS rows"
    )
    return df.groupBy(*map(quoted, keys), "day").agg(*totals)


@dataclass(frozen=True)
class LookbackSpec:
    """Metrics to compute for each target day. A window of w days includes the target day.

    ``windows`` produces ``sum_<w>``. ``peak_days`` adds ``peak``, the maximum daily total over
    that many days. ``days_ahead`` adds ``sum_ahead``, the sum over the days after the target, for
    backtests. ``count_rows`` adds ``count_<w>``, the number of input rows in each window.
    """

    windows: Sequence[int]
    peak_days: int = 0
    days_ahead: int = 0
    count_rows: bool = False

    def __post_init__(self) -> None:
        if (
            not self.windows
            or min(self.windows) < 1
            or len(set(self.windows)) < len(self.windows)
        ):
            raise InputError(
                f"windows must be distinct and positive: {list(self.windows)}"
            )

    @property
    def reach(self) -> int:
        """The longest lookback in days, including the target day."""
        return max(*self.windows, self.peak_days)

    def needed_days(self, target_days: Days) -> list[date]:
        """Return the input days required to compute the target days."""
        offsets = range(-self.days_ahead, self.reach)
        return sorted(
            {
                day - timedelta(offset)
                for day in parse_days(target_days)
                for offset in offsets
            }
        )

    def measure(
        self, df: DataFrame, keys: Sequence[str], target_days: Days
    ) -> DataFrame:
        """Compute metrics for each key and ``target_day`` with input in the longest window.

        ``df`` must contain the keys, ``day`` and ``value``. For multiple target days, it is
        pre-aggregated to daily totals and repartitioned by key, so the fan-out to target days
        stays within each partition.
        """
        days = parse_days(target_days)
        key_columns = [quoted(key) for key in keys]
        needs_daily_totals = len(days) > 1 or self.peak_days or self.count_rows
        daily_df = aggregate_daily_totals(df, keys) if needs_daily_totals else df
        if len(days) > 1 and keys:
            daily_df = daily_df.repartition(*key_columns)
        windowed_df = (
            self._with_targets(daily_df, days)
            .withColumn("age", F.datediff("target_day", "day"))
            .filter(f"age BETWEEN {-self.days_ahead} AND {self.reach - 1}")
        )
        has_input = F.expr(
            f"bool_or(age BETWEEN 0 AND {max(self.windows) - 1}) AS seen"
        )
        metrics_df = windowed_df.groupBy(*key_columns, "target_day").agg(
            has_input, *self._aggregates()
        )
        return metrics_df.filter("seen").drop("seen")

    def _with_targets(self, daily_df: DataFrame, target_days: list[date]) -> DataFrame:
        """Add ``target_day`` by exploding the target days, or the window offsets if fewer."""
        if len(target_days) <= self.reach:
            return daily_df.withColumn("target_day", F.explode(day_array(target_days)))
        offsets_sql = f"explode(sequence({-self.days_ahead}, {self.reach - 1})) AS step"
        exploded_df = daily_df.selectExpr("*", offsets_sql).withColumn(
            "target_day", F.date_add("day", "step")
        )
        return exploded_df.filter(is_in_days("target_day", target_days))

    def _aggregates(self) -> list[Column]:
        metric_columns = (
            {"sum": "value", "count": "rows"} if self.count_rows else {"sum": "value"}
        )
        expressions = [
            _rounded_sum_sql(f"IF(age BETWEEN 0 AND {window - 1}, {column}, 0)")
            + f" AS {metric}_{window}"
            for metric, column in metric_columns.items()
            for window in self.windows
        ]
        if self.peak_days:
            expressions.append(
                f"max(IF(age BETWEEN 0 AND {self.peak_days - 1}, value, NULL)) AS peak"
            )
        if self.days_ahead:
            expressions.append(
                _rounded_sum_sql("IF(age < 0, value, 0)") + " AS sum_ahead"
            )
        return [F.expr(expression) for expression in expressions]


def _rounded_sum_sql(expression: str) -> str:
    """Build SQL for a sum rounded to nine decimal places.

    Otherwise floating-point error could leave ten times 0.1 just below 1, which truncates to 0.
    """
    sum_sql = f"sum({expression})"
    return f"rint({sum_sql}) + rint(({sum_sql} - rint({sum_sql})) * 1e9) / 1e9"
