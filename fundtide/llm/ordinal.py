"""Ordinal regression on a bounded sample using a cumulative link model (McCullagh, 1980).

All levels share one weight per feature, and ``P(level > k) = sigmoid(score - thresholds[k])``.
"""

from collections import deque
from collections.abc import Callable

import numpy as np

from fundtide.llm.arrays import RaggedArray

_MAX_STEPS = 150
_REMEMBERED_STEPS = 10
_TOLERANCE = 1e-5


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_cumulative_link(
    features: RaggedArray, values: np.ndarray, levels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds by maximum likelihood, with an L2 term of ``penalty / 2 * ||w||^2``.

    ``features`` holds each row's feature indices and ``values`` the corresponding values. ``levels`` must be
    contiguous from 0. Thresholds are parameterized as the first threshold and log gaps to keep them ordered.
    """
    n_features = features.values.max(initial=-1) + 1
    n_thresholds = levels.max()
    row_sizes = features.sizes

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:n_features], np.cumsum(
            np.append(params[n_features], np.exp(params[n_features + 1 :]))
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(params)
        scores = RaggedArray(weights[features.values] * values, features.bounds).sums()
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower = cutpoints[levels] - scores
        upper = cutpoints[levels + 1] - scores
        # Factor sigmoid(upper) - sigmoid(lower) into a product so that its logarithm is numerically stable.
        loss = (
            np.logaddexp(0, -upper)
            + np.logaddexp(0, lower)
            - np.log(-np.expm1(lower - upper))
        )
        gap_term = 1 / np.expm1(upper - lower)
        grad_lower = sigmoid(lower) + gap_term
        grad_upper = -sigmoid(-upper) - gap_term
        grad_weights = np.bincount(
            features.values,
            np.repeat(-grad_lower - grad_upper, row_sizes) * values,
            n_features,
        )
        grad_thresholds = (
            np.bincount(levels, grad_upper)[:-1] + np.bincount(levels, grad_lower)[1:]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        return loss.sum() + penalty / 2 * weights @ weights, np.append(
            grad_weights + penalty * weights, grad_gaps
        )

    cumulative_probs = np.cumsum(np.bincount(levels))[:n_thresholds] / len(levels)
    logits = np.log(cumulative_probs / (1 - cumulative_probs))
    with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
        return unpack(
            _minimize_lbfgs(
                objective,
                np.concatenate(
                    [np.zeros(n_features), logits[:1], np.log(np.diff(logits))]
                ),
            )
        )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with an Armijo backtracking line search."""
    loss, grad = objective(params)
    history = deque(maxlen=_REMEMBERED_STEPS)
    for _ in range(_MAX_STEPS):
        step, alphas = -grad, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        step *= (
            history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            if history
            else 1 / (1 + loss)
        )
        for (param_delta, grad_delta), alpha in zip(
            history, reversed(alphas), strict=True
        ):
            step += (
                alpha - grad_delta @ step / (param_delta @ grad_delta)
            ) * param_delta

        new_loss, new_grad = objective(params + step)
        while not new_loss <= loss + 1e-4 * (grad @ step):
            step /= 2
            new_loss, new_grad = objective(params + step)
        if step @ (new_grad - grad) > 0:
            history.append((step, new_grad - grad))
        converged = loss - new_loss <= _TOLERANCE * loss
        params = params + step
        loss = new_loss
        grad = new_grad
        if converged:
            break
    return params
