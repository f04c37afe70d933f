"""Brute-force NumPy reference implementations of the statistics and models."""

import math

import numpy as np


def _integrate_tail(log_density, start: float) -> float:
    """Integrate a density from ``start`` to infinity using the trapezoid rule on a logarithmic grid."""
    log_grid = np.linspace(-60, 60, 40_001)
    area = float(
        np.trapezoid(np.exp(log_density(start + np.exp(log_grid)) + log_grid), log_grid)
    )
    return area if area >= 1e-300 else 0.0


def t_two_sided_p_value(t: float, df: float) -> float:
    log_norm = (
        math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - math.log(df * math.pi) / 2
    )
    return 2 * _integrate_tail(
        lambda x: log_norm - (df + 1) / 2 * np.log1p(x * x / df), abs(t)
    )


def f_upper_tail(f: float, df_between: float, df_within: float) -> float:
    a, b = df_between / 2, df_within / 2
    log_norm = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(a / b)
    )
    return _integrate_tail(
        lambda x: log_norm + (a - 1) * np.log(x) - (a + b) * np.log1p(a / b * x), f
    )


def chi_square_upper_tail(chi_square: float, df: float) -> float:
    log_norm = -df / 2 * math.log(2) - math.lgamma(df / 2)
    return _integrate_tail(
        lambda x: log_norm + (df / 2 - 1) * np.log(x) - x / 2, chi_square
    )


def roc_auc(scores, labels) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    scores = np.asarray(scores, float)
    is_positive = np.asarray(labels) == 1
    return (
        float(np.sign(scores[is_positive, None] - scores[~is_positive]).mean() + 1) / 2
    )


def standardize(values, fit_values=None) -> np.ndarray:
    values = np.asarray(values, float)
    reference = values if fit_values is None else np.asarray(fit_values, float)
    return (values - reference.mean(axis=0)) / np.where(
        np.ptp(reference, axis=0), reference.std(axis=0), 1
    )


def squared_distances(points, centroids) -> np.ndarray:
    """Return squared Euclidean distances, with one row per point and one column per centroid."""
    return ((np.asarray(points)[:, None] - np.asarray(centroids)) ** 2).sum(axis=2)


def median_kmeans_inertia(points: np.ndarray, k: int) -> float:
    """Return the median inertia of ten converged k-means++ runs."""
    inertias = []
    for rng in map(np.random.default_rng, range(10)):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            min_sq_distances = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=min_sq_distances / min_sq_distances.sum()),
                ]
            )
        previous = None
        while not np.array_equal(centroids, previous):
            labels, previous = (
                squared_distances(points, centroids).argmin(axis=1),
                centroids,
            )
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        inertias.append(squared_distances(points, centroids).min(axis=1).sum())
    return float(np.median(inertias))


class BalancedLogisticRegression:
    """Class-balanced, L2-regularized logistic regression. The intercept is the last coefficient."""

    def __init__(self, features: np.ndarray, labels):
        self.inputs = np.column_stack([features, np.ones(len(features))])
        self.labels = np.asarray(labels, int)
        self.weights = (len(self.labels) / (2 * np.bincount(self.labels)))[self.labels]
        self.penalty = np.diag([1.0] * features.shape[1] + [0.0])

    def objective(self, coefficients: np.ndarray) -> float:
        margins = self.inputs @ coefficients
        losses = np.logaddexp(0, margins) - self.labels * margins
        return self.weights @ losses + coefficients @ self.penalty @ coefficients / 2

    def optimum(self) -> np.ndarray:
        """Return the optimal coefficients, using Newton's method with a step size of 0.5."""
        coefficients = np.zeros(self.inputs.shape[1])
        for _ in range(60):
            probs = 1 / (1 + np.exp(-self.inputs @ coefficients))
            gradient = (
                self.inputs.T @ (self.weights * (probs - self.labels))
                + self.penalty @ coefficients
            )
            hessian = (self.inputs.T * self.weights * probs * (1 - probs)) @ self.inputs
            coefficients -= np.linalg.solve(hessian + self.penalty, gradient) / 2
        return coefficients
