"""Delivery fee model, trained on booked accruals to predict fees that are not yet booked.

The model uses the tariff's functional form but learns all coefficients from data::

    fee = base(volume) * factor(hours) + amount * share(hours)

All three curves are piecewise linear. The base includes a correction that applies from the tariff
change date, so the few days of recent data determine only that correction and the full history
determines the rest. Base and factor are multiplied, so they are fitted by alternating least squares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.functions.numbers import unsigned_number
from stallwise.functions.text import is_filled
from stallwise.models.linear import Weights, fit_least_squares, weighted_sum_sql
from stallwise.operators.days import Day, parse_day
from stallwise.operators.dedup import first_per_key
from stallwise.operators.joins import SaltingPlan, salted_join, broadcast_or_salted_join
from stallwise.plans.catalog.products import DEFAULT_LITRES, get_product_details
from stallwise.plans.logistics.accruals import sum_fees_by_shipment
from stallwise.plans.logistics.hours import average_manual_hours
from stallwise.plans.logistics.tariff import Tariff
from stallwise.plans.sales.lines import filter_dated_lines, is_not_cancelled
from stallwise.sources.tables import SellerData

# Spline knots, and the default delivery hours for days with no data.
LITRE_KNOTS = (0, 1, 3, 10, 40)
HOUR_KNOTS = (29, 40, 50)
TYPICAL_HOURS = 38

NUM_ITERATIONS = 2
RIDGE = 0.05
MIN_FEE = 1.0


def _build_spline_features(
    prefix: str, column: str, knots: tuple[int, ...], multiplier: str = "1"
) -> dict[str, str]:
    hinge_terms = {
        f"{prefix}_from_{knot}": f"{multiplier} * greatest(0, {column} - {knot})"
        for knot in knots
    }
    return {prefix: multiplier, **hinge_terms}


_CHANGE_FEATURES = _build_spline_features(
    "change", "litres", LITRE_KNOTS, "int(is_new)"
)
_BASE_FEATURES = (
    _build_spline_features("base", "litres", LITRE_KNOTS) | _CHANGE_FEATURES
)
_FACTOR_FEATURES = _build_spline_features("factor", "day_hours", HOUR_KNOTS)
_SHARE_FEATURES = _build_spline_features(
    "share", "day_hours", HOUR_KNOTS, "amount / 1000"
)


def get_single_line_shipments(
    data: SellerData, new_from: Day = Tariff.new_from
) -> DataFrame:
    """Return the model inputs for each non-cancelled shipment with exactly one order line.

    ``actual_fee`` is the booked fee if it is positive and from a single accrual, otherwise null.
    """
    columns = [
        "line_id",
        "shipment_no",
        "processed_at",
        "status",
        "product_id",
        "shipped_amount",
    ]
    shipment_lines = (
        data["order_lines"].filter(is_filled("shipment_no")).select(*columns)
    )
    shipments = first_per_key(
        shipment_lines, ["shipment_no"], ["line_id"], lines=F.count("*")
    )
    single_line_df = filter_dated_lines(
        shipments.filter("lines = 1").filter(is_not_cancelled()), columns
    )
    labels = sum_fees_by_shipment(data["accruals"]).filter(
        "accrual_count = 1 AND accrued > 0"
    )
    labelled_df = single_line_df.join(labels, "shipment_no", "left")
    volumes = get_product_details(data["products"], ["litres"])
    hours = average_manual_hours(data["delivery_hours"]).withColumnRenamed(
        "hours_day", "order_day"
    )
    salting = SaltingPlan.measure(data["order_lines"], "product_id")
    with_volume_df = salted_join(
        labelled_df, volumes, "product_id", ["line_id"], salting=salting
    )
    return (
        broadcast_or_salted_join(with_volume_df, hours, "order_day", ["line_id"])
        .fillna({"litres": DEFAULT_LITRES, "day_hours": TYPICAL_HOURS})
        .withColumn("amount", unsigned_number("shipped_amount"))
        .selectExpr(
            "shipment_no",
            "order_day",
            "litres",
            "day_hours",
            "amount",
            f"order_day >= DATE '{parse_day(new_from)}' AS is_new",
            "accrued AS actual_fee",
        )
    )


def train_fee_model(shipments: DataFrame) -> Weights:
    """Fit the model on labelled shipments. Checkpoint the input, as it is scanned several times."""
    examples = shipments.filter("actual_fee IS NOT NULL")
    weights = dict.fromkeys(
        [*_BASE_FEATURES, *_FACTOR_FEATURES, *_SHARE_FEATURES], 0.0
    ) | {"factor": 1.0}
    for free_features, fixed_features in [
        (_BASE_FEATURES, _FACTOR_FEATURES),
        (_FACTOR_FEATURES, _BASE_FEATURES),
    ] * NUM_ITERATIONS:
        training_df = examples.selectExpr(
            "*", f"{weighted_sum_sql(fixed_features, weights)} AS fixed"
        )
        features = {
            name: f"{term} * fixed" for name, term in free_features.items()
        } | _SHARE_FEATURES
        weights |= fit_least_squares(
            training_df, features, "actual_fee", ridge=RIDGE, prior=weights
        )[0]
    return weights


def with_predicted_fee(shipments: DataFrame, weights: Weights) -> DataFrame:
    """Add ``predicted_fee``, which is always positive."""
    base, factor, share = (
        weighted_sum_sql(features, weights)
        for features in (_BASE_FEATURES, _FACTOR_FEATURES, _SHARE_FEATURES)
    )
    return shipments.withColumn(
        "predicted_fee", F.expr(f"greatest({MIN_FEE}D, {base} * {factor} + {share})")
    )
