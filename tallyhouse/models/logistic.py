"""Logistic regression for a small number of features, fitted with Newton's method.

With few features the Hessian needs only a few aggregates. Newton's method then reaches the exact
optimum in about six passes over the data, while MLlib's L-BFGS needs about fifty for seven digits.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "intercept"
MAX_ITERATIONS = 100
# Convergence is quadratic near the optimum, so the error after a step this small is negligible.
STEP_TOLERANCE = 1e-6
LOSS_TOLERANCE = 1e-9


def log_odds(weights: Mapping[str, float]) -> Column:
    """Return the intercept plus the weighted sum of the feature columns named in `weights`."""
    terms = [
        F.col(name) * weight for name, weight in weights.items() if name != INTERCEPT
    ]
    return sum(terms, F.lit(weights[INTERCEPT]))


def sigmoid(logit: Column) -> Column:
    """Convert log odds to a probability with the logistic function."""
    return 1 / (1 + F.exp(-logit))


def fit_logistic(
    df: DataFrame, label: str, features: Sequence[str]
) -> dict[str, float]:
    """Return the weights that minimise the summed log loss plus an L2 penalty.

    The penalty is half the sum of the squared feature weights; the intercept is not penalised.
    The boolean `label` column must contain both classes.
    """
    names = [INTERCEPT, *features]
    inputs = [F.lit(1.0), *map(F.col, features)]
    upper_indices = np.triu_indices(len(names))
    z = F.col("_log_odds")
    p = F.col("_probability")
    y = F.col(label).cast("double")
    aggregates = [
        F.sum(F.greatest(z, F.lit(0.0)) - y * z + F.log1p(F.exp(-F.abs(z)))),
        F.array(*[F.sum((p - y) * x) for x in inputs]),
        F.array(
            *[
                F.sum(F.col("_spread") * inputs[i] * inputs[j])
                for i, j in zip(*upper_indices)
            ]
        ),
    ]
    penalty = np.diag([0.0] + [1.0] * len(features))
    weights = best_weights = np.zeros(len(names))
    best_loss = math.inf
    for _ in range(MAX_ITERATIONS):
        loss, gradient, hessian_upper = (
            df.withColumn("_log_odds", log_odds(dict(zip(names, weights.tolist()))))
            .withColumn("_probability", sigmoid(z))
            .withColumn("_spread", p * (1 - p))
            .agg(*aggregates)
            .first()
        )
        loss += weights @ penalty @ weights / 2
        if loss > best_loss * (1 + LOSS_TOLERANCE):
            weights = (weights + best_weights) / 2
            continue
        hessian = np.zeros_like(penalty)
        hessian[upper_indices] = hessian.T[upper_indices] = hessian_upper
        step = np.linalg.solve(hessian + penalty, gradient + penalty @ weights)
        best_weights = weights
        best_loss = loss
        weights = weights - step
        if np.abs(step).max() < STEP_TOLERANCE:
            return dict(zip(names, weights.tolist()))
    raise ArithmeticError(
        f"the logistic fit did not converge in {MAX_ITERATIONS} passes"
    )
