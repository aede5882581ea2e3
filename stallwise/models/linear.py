"""Linear models over named columns, fitted in one aggregation and scored as a SQL expression."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.operators.small import create_local_dataframe, collect_settings_rows
from stallwise.sinks.tables import SnapshotTable

Weights = dict[str, float]

MAX_WEIGHTS = 1_000

# Round weights to this many significant digits so they do not depend on task completion order.
ROUNDING_DIGITS = 6


def fit_least_squares(
    examples: DataFrame,
    features: Mapping[str, str],
    label: str,
    sample_weight: str = "1",
    ridge: float = 0.0,
    prior: Mapping[str, float] | None = None,
) -> tuple[Weights, int]:
    """Fit least squares without an intercept and return the weights and the example count.

    Features, label and sample weight are SQL expressions. Spark aggregates the normal equations,
    one row per feature, and only that small matrix is collected. ``ridge`` shrinks the weights
    toward ``prior`` (default 0), which also resolves underdetermined weights.
    """
    names = list(features)
    num_features = len(features)
    inputs = ", ".join(f"double({term})" for term in (*features.values(), label))
    vectors_df = examples.selectExpr(f"array({inputs}) AS x", f"{sample_weight} AS w")
    equations_df = (
        vectors_df.selectExpr("*", f"explode(sequence(0, {num_features - 1})) AS n")
        .groupBy("n")
        .agg(
            F.count("*"),
            *[F.expr(f"sum(w * x[n] * x[{j}])") for j in range(num_features + 1)],
        )
    )
    rows = sorted(equations_df.collect())
    sums = (
        np.array([row[2:] for row in rows])
        if rows
        else np.zeros((num_features, num_features + 1))
    )
    gram = sums[:, :num_features]
    moments = sums[:, num_features]
    prior_weights = np.array([(prior or {}).get(name, 0.0) for name in names])
    delta = np.linalg.lstsq(
        gram + ridge * np.eye(num_features), moments - gram @ prior_weights, rcond=1e-13
    )[0]
    weights = {
        name: float(f"{value:.{ROUNDING_DIGITS}g}")
        for name, value in zip(names, prior_weights + delta, strict=True)
    }
    return weights, rows[0][1] if rows else 0


def fit_least_absolute_error(
    examples: DataFrame,
    features: Mapping[str, str],
    label: str,
    ridge: float,
    prior: Mapping[str, float],
    num_iterations: int = 4,
) -> Weights:
    """Approximate a least absolute error fit using iteratively reweighted least squares."""
    weights = {name: prior.get(name, 0.0) for name in features}
    for _ in range(num_iterations):
        sample_weight = (
            f"1 / greatest(1, abs({label} - {weighted_sum_sql(features, weights)}))"
        )
        weights, _ = fit_least_squares(
            examples, features, label, sample_weight, ridge, prior
        )
    return weights


def weighted_sum_sql(features: Mapping[str, str], weights: Mapping[str, float]) -> str:
    """Build the SQL expression for the model's prediction."""
    return "({})".format(
        " + ".join(f"{weights[name]!r}D * ({term})" for name, term in features.items())
    )


def save_weights(spark: SparkSession, weights: Mapping[str, float], path: str) -> None:
    """Save the weights as the current snapshot at ``path``, retaining earlier versions."""
    weights_df = create_local_dataframe(
        spark, weights.items(), "feature string, weight double"
    )
    SnapshotTable(spark, path).replace_periods(weights_df)


def load_weights(spark: SparkSession, path: str) -> Weights:
    """Load the latest weights saved at ``path``."""
    return dict(
        collect_settings_rows(
            SnapshotTable(spark, path).read(), MAX_WEIGHTS, "saved weights"
        )
    )
