"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse binary features.

All grades share one score, the sum of a text's feature weights. The probability of a grade above
the k-th is the logistic function of the score minus the k-th threshold. The thresholds are ordered,
so these probabilities are always monotonic.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MIN_RELEVANCE = 0.15

_RIDGE_SHARE = 0.05


@dataclass(frozen=True)
class OrdinalModel:
    """Ascending ``grades``, the ``thresholds`` between them, and weights of sorted ``features``."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def scores(
        self, rows: np.ndarray, features: np.ndarray, num_examples: int
    ) -> np.ndarray:
        """Return each example's score, where example ``rows[n]`` has feature ``features[n]``."""
        is_known = isin_sorted(features, self.features)
        weights = self.weights[np.searchsorted(self.features, features[is_known])]
        return np.bincount(rows[is_known], weights, num_examples)

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """For each score and grade, return the probability of that grade or higher."""
        cutpoints = np.append(-np.inf, self.thresholds)[: len(self.grades)]
        return _logistic(scores[:, None] - cutpoints)

    def expected_grade(self, scores: np.ndarray) -> np.ndarray:
        return self.at_least(scores) @ np.diff(self.grades, prepend=0)

    def tail_probability(self, scores: np.ndarray, min_grade: float) -> np.ndarray:
        index = np.searchsorted(self.grades, min_grade)
        return self.at_least(scores)[:, index : index + 1].sum(axis=1)


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def fit_ordinal(
    rows: np.ndarray,
    features: np.ndarray,
    ratings: np.ndarray,
    penalty: float,
    max_steps: int,
    min_relevance: float = MIN_RELEVANCE,
) -> tuple[OrdinalModel, bool]:
    """Fit by penalised maximum likelihood and return the model and whether it converged.

    Example ``rows[n]`` has feature ``features[n]``. The penalty is an adaptive elastic net: it is
    stronger for features with lower univariate relevance and, like the noise, scales with the
    square root of the sample size. Uninformative weights stay at exactly 0, so the scores of long
    texts don't accumulate thousands of small errors. Features whose log-odds shift is less than
    ``min_relevance`` times the largest are dropped before fitting.
    """
    grades, labels = np.unique(ratings, return_inverse=True)
    num_thresholds = len(grades) - 1
    if num_thresholds < 1:
        return OrdinalModel(grades, np.zeros(0), features[:0], np.zeros(0)), True
    features, columns = np.unique(features, return_inverse=True)
    relevance = _feature_relevance(rows, columns, labels)
    is_relevant = relevance[columns] >= min_relevance
    rows, (selected, columns) = rows[is_relevant], np.unique(
        columns[is_relevant], return_inverse=True
    )
    scales = relevance[selected] ** 2
    lasso = penalty * np.sqrt(len(ratings))
    ridge = _RIDGE_SHARE * lasso

    def get_thresholds(params: np.ndarray) -> np.ndarray:
        return np.append(params[0], np.exp(params[1:num_thresholds])).cumsum()

    def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefs = params[num_thresholds:]
        scores = np.bincount(rows, (coefs * scales)[columns], len(ratings))
        edges = np.concatenate([[-np.inf], get_thresholds(params), [np.inf]])
        upper = edges[labels + 1] - scores
        lower = edges[labels] - scores
        # Compute logistic(upper) - logistic(lower) as a product to avoid catastrophic cancellation.
        gaps = np.maximum(upper - lower, 1e-12)
        nll = (
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(-np.expm1(-gaps))
        )
        gap_term = np.exp(-gaps) / -np.expm1(-gaps)
        grad_upper = -_logistic(-upper) - gap_term
        grad_lower = _logistic(lower) + gap_term
        grad_edges = np.bincount(
            np.append(labels + 1, labels), np.append(grad_upper, grad_lower)
        )
        grad_thresholds = grad_edges[num_thresholds:0:-1].cumsum()[::-1] * np.append(
            1, np.exp(params[1:num_thresholds])
        )
        grad_coefs = ridge * coefs - scales * np.bincount(
            columns, (grad_upper + grad_lower)[rows]
        )
        return nll.sum() + ridge * (coefs @ coefs) / 2, np.append(
            grad_thresholds, grad_coefs
        )

    penalties = np.append(np.zeros(num_thresholds), np.full(len(selected), lasso))
    params, converged = minimise_with_l1(compute_loss, penalties, max_steps)
    weights = params[num_thresholds:] * scales
    nonzero_terms = features[selected][weights != 0], weights[weights != 0]
    return OrdinalModel(grades, get_thresholds(params), *nonzero_terms), converged


def minimise_with_l1(
    loss_fn: Callable, penalties: np.ndarray, max_steps: int, tolerance: float = 1e-4
) -> tuple[np.ndarray, bool]:
    """Run orthant-wise L-BFGS (Andrew and Gao, 2007) until the loss plateaus over ten steps."""
    params = np.zeros(len(penalties))
    loss, gradient = loss_fn(params)
    history, losses = deque(maxlen=10), [loss]
    for _ in range(max_steps):
        grad_at_zero = np.sign(gradient) * np.maximum(np.abs(gradient) - penalties, 0)
        pseudo_gradient = np.where(
            params == 0, grad_at_zero, gradient + penalties * np.sign(params)
        )
        direction = -_inverse_hessian_times(pseudo_gradient, history)
        direction[(params == 0) & (direction * pseudo_gradient >= 0)] = 0
        orthant = np.where(params == 0, -np.sign(pseudo_gradient), np.sign(params))
        for step in 0.5 ** np.arange(40) / max(1, np.abs(direction).max() / 5):
            new_params = params + step * direction
            new_params[(penalties > 0) & (new_params * orthant < 0)] = 0
            loss, new_gradient = loss_fn(new_params)
            loss += penalties @ np.abs(new_params)
            if loss <= losses[-1] + 1e-4 * (pseudo_gradient @ (new_params - params)):
                break
        if (new_params - params) @ (new_gradient - gradient) > 0:
            history.append((new_params - params, new_gradient - gradient))
        params, gradient = new_params, new_gradient
        losses.append(loss)
        if len(losses) > 10 and losses[-11] - loss <= tolerance * loss:
            return params, True
    return params, False


def _feature_relevance(
    rows: np.ndarray, columns: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return each feature's largest log-odds shift at any threshold, relative to the overall max."""
    shifts = []
    for label in range(1, labels.max() + 1):
        base_rate = (labels >= label).mean()
        rates = (np.bincount(columns, labels[rows] >= label) + base_rate) / (
            np.bincount(columns) + 1
        )
        shifts.append(np.abs(np.log(rates / (1 - rates) * (1 - base_rate) / base_rate)))
    return np.max(shifts, axis=0) / np.max(shifts, initial=1e-9)


def _inverse_hessian_times(vector: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return vector / max(np.linalg.norm(vector), 1)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * (step @ grad_diff / (grad_diff @ grad_diff))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
