"""Tests for model accuracy on held-out days and for leakage of future data."""

from __future__ import annotations

import numpy as np
import pytest

from stallwise.functions.dates import day_of
from stallwise.models import demand, queries
from stallwise.models.linear import fit_least_squares
from stallwise.plain_sql import expand_macros
from stallwise.plans.periods import BACKTEST_DAYS
from stallwise.plans.sales.queries import weighted_daily_sales
from stallwise.sources.tables import SellerData, read_table
from tests.comparing import assert_same_rows, collect_rows, run_sql

WEEKLY_EXAMPLES_SQL = """
    WITH following AS (
        SELECT target_day, product_id, sum(units) / 7 AS label FROM <<lines>>
        JOIN <<days: 2025-08-16 | 2025-09-07>> ON order_day - target_day BETWEEN 1 AND 7
        GROUP BY ALL)
    SELECT sum_7 / 7, sum_14 / 14, sum_28 / 28, sum_60 / 60, sum_90 / 90, coalesce(label, 0)
    FROM <<sums: product_id | 2025-08-16 | 2025-09-07>>
    LEFT JOIN following USING (target_day, product_id) WHERE product_id IS NOT NULL"""

WEEKLY_OUTCOMES_SQL = """
    SELECT product_key, coalesce(sum(units) FILTER (age BETWEEN -7 AND -1), 0),
           sum(units) FILTER (age BETWEEN 0 AND 89) * 7 / 90 AS baseline
    FROM (SELECT *, <<clean_id: product_id>> AS product_key, DATE '2025-09-07' - order_day AS age
          FROM <<lines>>)
    WHERE product_key IS NOT NULL GROUP BY ALL HAVING baseline IS NOT NULL"""

LABELLED_SHIPMENTS_SQL = """
    SELECT shipment_no, CASE WHEN accrual_count = 1 AND accrued > 0 THEN accrued END,
           order_day >= DATE '2025-09-06'
    FROM (FROM <<lines>> QUALIFY count(*) OVER (PARTITION BY shipment_no) = 1)
    LEFT JOIN <<shipment_accrued_logistics>> USING (shipment_no)
    WHERE <<filled: shipment_no>> AND live AND order_day IS NOT NULL"""


@pytest.fixture(params=["sf0.1", "rough"])
def data_dir(request, samples, rough_dir):
    return rough_dir if request.param == "rough" else str(samples / request.param)


def test_least_squares_handles_collinear_features_and_empty_input(spark):
    features = {"x": "id", "twin": "id", "one": "1"}
    weights, count = fit_least_squares(spark.range(50), features, "4 * id + 3")
    assert (weights, count) == ({"x": 2, "twin": 2, "one": 3}, 50)
    assert (
        fit_least_squares(spark.range(0), features, "id", prior={"x": 1})[0]["x"] == 1
    )


def test_window_weights_minimise_mean_squared_error(spark, rough_dir):
    examples = np.array(run_sql(expand_macros(WEEKLY_EXAMPLES_SQL), rough_dir)[1])
    features, labels = examples[:, :5], examples[:, 5]
    weight_rows = sorted(queries.learned_window_weights(spark, rough_dir).collect())
    assert [row[:2] for row in weight_rows] == [
        (window, len(labels)) for window in (7, 14, 28, 60, 90)
    ]
    min_mse = np.mean((features @ np.linalg.lstsq(features, labels)[0] - labels) ** 2)
    assert (
        np.mean((features @ [row.weight for row in weight_rows] - labels) ** 2)
        <= min_mse * 1.000001
    )


def test_weighted_daily_sales_accepts_saved_weights(spark, small_dir, tmp_path):
    demand.train_window_weights(
        read_table(spark, small_dir, "order_lines"), BACKTEST_DAYS, tmp_path
    )
    weights = demand.load_window_weights(spark, tmp_path)
    assert sorted(weights) == [7, 14, 28, 60, 90]
    estimates = weighted_daily_sales(spark, small_dir, weights=weights)
    assert not estimates.filter("daily_sales > 0").isEmpty()


def test_forecast_outperforms_90_day_mean_on_held_out_week(spark, data_dir):
    forecast_rows = collect_rows(queries.demand_forecast(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in forecast_rows],
        run_sql(expand_macros(WEEKLY_OUTCOMES_SQL), data_dir)[1],
    )
    actual, baseline, forecast = np.array([row[1:] for row in forecast_rows]).T
    assert np.isfinite(forecast).all() and forecast.min() >= 0
    assert np.abs(forecast - actual).sum() <= 0.95 * np.abs(baseline - actual).sum()


def test_future_order_lines_do_not_leak_into_forecast(spark, small_dir):
    def run_forecast(order_lines):
        weights = demand.train_forecast(order_lines, "2025-09-07")
        return sorted(
            collect_rows(
                demand.forecast_week(order_lines, "2025-09-07", weights).drop(
                    "actual_units"
                )
            )
        )

    order_lines = read_table(spark, small_dir, "order_lines")
    assert run_forecast(order_lines) == run_forecast(
        order_lines.filter(day_of("processed_at") <= "2025-09-07").repartition(5)
    )


def test_fee_model_halves_mean_baseline_error(spark, data_dir):
    shipments = run_sql(expand_macros(LABELLED_SHIPMENTS_SQL), data_dir)[1]
    prediction_rows = collect_rows(queries.logistics_fee_model(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in prediction_rows], [row[:2] for row in shipments if row[2]]
    )
    assert all(0 < predicted < 10_000 for _, _, predicted in prediction_rows)
    mean_fee = np.mean(
        [fee for _, fee, is_held_out in shipments if fee and not is_held_out]
    )
    actual, predicted = np.array([row[1:] for row in prediction_rows if row[1]]).T
    assert np.abs(predicted - actual).mean() <= 0.5 * np.abs(mean_fee - actual).mean()


def test_held_out_accruals_do_not_leak_into_fee_predictions(spark, small_dir, tmp_path):
    before_df = queries.logistics_fee_model(spark, small_dir)
    data = SellerData(spark, small_dir)
    held_out_df = before_df.selectExpr("shipment_no AS shipment_or_service")
    data.register(
        "accruals",
        data["accruals"].join(held_out_df, "shipment_or_service", "left_anti"),
    )
    for name in ("order_lines", "accruals", "products", "delivery_hours"):
        data[name].write.parquet(f"{tmp_path}/{name}.parquet")
    after_df = queries.logistics_fee_model(spark, str(tmp_path))
    assert_same_rows(
        after_df.drop("actual_fee"), collect_rows(before_df.drop("actual_fee"))
    )
