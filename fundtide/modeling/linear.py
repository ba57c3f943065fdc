"""Pooled ridge and Huber regressions that estimate the sign and size of each feature's effect on the target.

MLlib rescales its penalty by the label's standard deviation and estimates its own Huber threshold, so it cannot
express either objective. Here each pass over the data is a single aggregation of cross products, whose size
depends only on the number of features.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundtide.functions.numeric import clip, has_multiple_values
from fundtide.modeling.training import TrainingTable
from fundtide.operators.quantiles import LOWER_QUANTILE, UPPER_QUANTILE, exact_quantiles
from fundtide.sources.scratch import materialize
from fundtide.sources.tables import create_small_dataframe

EXPLANATORY_FEATURES = (
    "ret_21d",
    "ret_63d",
    "ret_126d",
    "vol_63d",
    "drawdown_63d",
    "log_net_assets",
    "is_month_end",
)
PENALTY = 0.001
HUBER_THRESHOLD = 0.01

_TOLERANCE = 1e-11
_MAX_PASSES = 200


class _FitState(NamedTuple):
    """The regularized mean loss at the given coefficients, with half its negative gradient and half its Hessian."""

    coefficients: np.ndarray
    cost: float
    descent: np.ndarray
    curvature: np.ndarray
    outlier_curvature: np.ndarray

    def step(self, caution: float) -> np.ndarray:
        """Compute the update damped by ``caution``: 0 is a Newton step, and 1 an IRLS step, which always descends."""
        return np.linalg.solve(
            self.curvature + caution * self.outlier_curvature, self.descent
        )


def ridge_coefficients(
    table: TrainingTable,
    features: Sequence[str] = EXPLANATORY_FEATURES,
    penalty: float = PENALTY,
) -> DataFrame:
    """Fit a ridge regression, minimizing mean squared error plus ``penalty`` times the squared coefficients."""
    design_df = standardize_features(table, features)
    initial_state = _evaluate_objective(
        design_df, features, np.zeros(len(features) + 1), math.inf, penalty
    )
    return _coefficient_table(design_df, features, initial_state.step(caution=0.0))


def huber_coefficients(
    table: TrainingTable,
    features: Sequence[str] = EXPLANATORY_FEATURES,
    threshold: float = HUBER_THRESHOLD,
    penalty: float = PENALTY,
) -> DataFrame:
    """Fit as in :func:`ridge_coefficients`, but with Huber loss, which is linear for residuals beyond ``threshold``."""
    design_df = materialize(standardize_features(table, features), "design")
    best = _evaluate_objective(
        design_df, features, np.zeros(len(features) + 1), threshold, penalty
    )
    damping = 0.1
    for _ in range(_MAX_PASSES):
        step = best.step(damping)
        if np.abs(step).max() < _TOLERANCE:
            return _coefficient_table(design_df, features, best.coefficients + step)
        candidate = _evaluate_objective(
            design_df, features, best.coefficients + step, threshold, penalty
        )
        if (
            damping == 1.0
            or candidate.cost < best.cost
            or math.isclose(candidate.cost, best.cost, rel_tol=1e-12)
        ):
            best, damping = candidate, max(damping / 10, 1e-9)
        else:
            damping = min(damping * 100, 1.0)
    raise ArithmeticError(
        f"The robust regression did not converge in {_MAX_PASSES} passes"
    )


def standardize_features(table: TrainingTable, features: Sequence[str]) -> DataFrame:
    """Return the target and the imputed features, winsorized to their central 98% and converted to z-scores.

    Constant or all-null features are set to 0.
    """
    df = table.model_input().select("target", *features)
    bounds = exact_quantiles(df, features, [LOWER_QUANTILE, UPPER_QUANTILE])
    clipped_df = df.withColumns(
        {name: clip(F.col(name), *bounds[name]) for name in features}
    )
    moments = (
        F.when(
            has_multiple_values(F.col(name)), F.array(F.avg(name), F.stddev_samp(name))
        ).alias(name)
        for name in features
    )
    stats = clipped_df.agg(*moments).first()

    def standardize(name: str) -> Column:
        if stats[name] is None:
            return F.lit(0.0)
        mean, stddev = stats[name]
        return (F.col(name) - mean) / stddev

    return clipped_df.withColumns({name: standardize(name) for name in features})


def _evaluate_objective(
    design_df: DataFrame,
    features: Sequence[str],
    coefficients: np.ndarray,
    threshold: float,
    penalty: float,
) -> _FitState:
    """Evaluate the objective and its derivatives in one pass.

    Weighted cross products of (1, features, residual) are aggregated separately for inliers and outliers.
    """
    intercept, *slopes = coefficients.tolist()
    fitted = sum(
        (F.col(name) * slope for name, slope in zip(features, slopes, strict=True)),
        F.lit(intercept),
    )
    abs_error = F.abs("residual")
    weighted_df = design_df.withColumn(
        "residual", F.col("target") - fitted
    ).withColumns(
        {
            "is_outlier": abs_error > threshold,
            "weight": F.when(abs_error > threshold, threshold / abs_error).otherwise(
                1.0
            ),
        }
    )
    terms = ["1", *(f"`{name}`" for name in features), "residual"]
    products = ", ".join(
        f"sum(weight * {a} * {b})" for a, b in combinations_with_replacement(terms, 2)
    )
    agg_df = weighted_df.groupBy("is_outlier").agg(
        F.count("*").alias("rows"), F.expr(f"array({products})").alias("sums")
    )

    sums = np.zeros((2, len(terms), len(terms)))
    counts = [0, 0]
    upper_triangle = np.triu_indices(len(terms))
    for group in agg_df.collect():
        group_idx = int(group.is_outlier)
        sums[group_idx][upper_triangle] = sums[group_idx].T[upper_triangle] = group.sums
        counts[group_idx] = group.rows
    inlier_gram, outlier_gram = sums / sum(counts)
    ridge = np.diag([0.0] + [penalty] * len(features))
    outlier_cost = (
        2 * outlier_gram[-1, -1] - threshold**2 * counts[1] / sum(counts)
        if counts[1]
        else 0.0
    )
    return _FitState(
        coefficients,
        cost=inlier_gram[-1, -1] + outlier_cost + coefficients @ ridge @ coefficients,
        descent=(inlier_gram + outlier_gram)[:-1, -1] - ridge @ coefficients,
        curvature=inlier_gram[:-1, :-1] + ridge,
        outlier_curvature=outlier_gram[:-1, :-1],
    )


def _coefficient_table(
    design_df: DataFrame, features: Sequence[str], coefficients: np.ndarray
) -> DataFrame:
    rows = zip(["intercept", *features], coefficients.tolist(), strict=True)
    return create_small_dataframe(
        design_df.sparkSession, rows, "term string, coefficient double"
    )
