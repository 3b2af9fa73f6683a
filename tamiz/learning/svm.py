"""Support vector classification and regression, solved in the primal to avoid pairwise row computations.

The RBF kernel is approximated with Nystroem features (Williams and Seeger, 2001), and the loss functions
are slightly smoothed so that Newton's method applies (Chapelle, 2007).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tamiz.functions import vectors
from tamiz.learning import newton
from tamiz.learning.design import Design, Fold, Task, append_predictions

LANDMARKS = 256

# Loss smoothing widths: in margin units for classification, in label standard deviations for regression.
_HINGE_WIDTH = 0.1
_TUBE_WIDTH = 0.03

# Log loss weight for calibration, set high enough that regularization only guards against a constant margin.
_CALIBRATION_COST = 1e4


@dataclass(frozen=True)
class RadialFeatures:
    """Nystroem features whose dot products approximate the RBF kernel exp(-gamma * squared distance)."""

    gamma: float
    landmarks: np.ndarray
    whitening: np.ndarray

    @classmethod
    def around(cls, landmarks: np.ndarray, gamma: float) -> "RadialFeatures":
        eigvals, eigvecs = np.linalg.eigh(
            np.exp(-gamma * vectors.squared_distances(landmarks, landmarks))
        )
        is_significant = eigvals > 1e-7 * eigvals[-1]
        return cls(
            gamma,
            landmarks,
            (eigvecs[:, is_significant] / np.sqrt(eigvals[is_significant])).astype(
                np.float32
            ),
        )

    @property
    def width(self) -> int:
        return self.whitening.shape[1]

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Compute the features in single precision, which is sufficient for fitting and twice as fast."""
        features = np.empty((len(x), self.width), np.float32)
        x = x.astype(np.float32)
        landmarks = self.landmarks.astype(np.float32)
        for row_slice in vectors.iter_row_slices(len(x), len(landmarks)):
            exponent = np.maximum(
                vectors.squared_distances(x[row_slice], landmarks)
                * np.float32(-self.gamma),
                -40,
            )
            features[row_slice] = np.exp(exponent) @ self.whitening
        return features

    def combine(self, x: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute `features @ weights` in double precision without materializing the features."""
        dual_coefs = self.whitening @ weights
        similarities = (
            np.exp(
                -self.gamma * vectors.squared_distances(x[row_slice], self.landmarks)
            )
            for row_slice in vectors.iter_row_slices(len(x), len(self.landmarks))
        )
        return np.concatenate([batch @ dual_coefs for batch in similarities])


@dataclass(frozen=True)
class Machines:
    """The fitted SVMs for one fold. `calibration` holds each classifier's Platt scaling slope and intercept."""

    radial: RadialFeatures
    kernels: list[str]
    coefficients: list[np.ndarray]
    calibration: np.ndarray | None = None

    def margins(self, x: np.ndarray) -> np.ndarray:
        margins = np.empty((len(x), len(self.kernels)))
        for kernel in set(self.kernels):
            model_idx = [i for i, name in enumerate(self.kernels) if name == kernel]
            coefs = np.column_stack([self.coefficients[i] for i in model_idx])
            margins[:, model_idx] = (
                self.radial.combine if kernel == "rbf" else np.matmul
            )(x, coefs[:-1]) + coefs[-1]
        return margins

    def predict(self, x: np.ndarray) -> np.ndarray:
        if self.calibration is None:
            return self.margins(x)
        return vectors.sigmoid(
            self.margins(x) * self.calibration[:, 0] + self.calibration[:, 1]
        )


@dataclass(frozen=True)
class SupportVectorFit:
    folds: list[Machines]

    def predict(self, df: DataFrame) -> DataFrame:
        return append_predictions(df, lambda fold, x: self.folds[fold].predict(x))


def _hinge_loss(margin: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, ...]:
    sign = 2 * label - 1
    loss, gradient, hessian = newton.soft_hinge(1 - sign * margin, _HINGE_WIDTH)
    return loss, -sign * gradient, hessian


def _signed_squared_loss(
    margin: np.ndarray, label: np.ndarray
) -> tuple[np.ndarray, ...]:
    return newton.squared_loss(margin, 2 * label - 1)


def _epsilon_insensitive_loss(
    epsilon: float, width: float, margin: np.ndarray, label: np.ndarray
) -> tuple[np.ndarray, ...]:
    upper = newton.soft_hinge(margin - label - epsilon, width)
    lower = newton.soft_hinge(label - margin - epsilon, width)
    return upper[0] + lower[0], upper[1] - lower[1], upper[2] + lower[2]


def _gamma(fold: Fold) -> float:
    """Return the RBF gamma: 1 / (number of features * variance of all feature values)."""
    variance = fold.variances.mean() + fold.means.var()
    return float(1 / (fold.width * variance)) if variance else 1.0


def fit_support_vectors(design: Design, settings: Sequence[dict]) -> SupportVectorFit:
    """Fit one SVM per fold and setting of `C`, `kernel` (rbf or linear) and, for regression, `epsilon`."""
    kernels = [setting["kernel"] for setting in settings]
    if unknown := set(kernels) - {"rbf", "linear"}:
        raise ValueError(f"Unknown kernels: {sorted(unknown)}")
    is_classifier = design.task is Task.CLASSIFICATION
    rbf_maps = [
        RadialFeatures.around(x, _gamma(fold))
        for fold, x in zip(design.folds, design.sample(LANDMARKS))
    ]

    # Warm start from a one-step least-squares fit, which puts many rows near the hinge points of the true loss.
    warm_start_problems, problems = [], []
    for fold_idx, fold in enumerate(design.folds):
        scale = 1.0 if is_classifier else math.sqrt(fold.label.variance) or 1.0
        for setting in settings:
            feature_map = rbf_maps[fold_idx] if setting["kernel"] == "rbf" else None
            initial_coefs = np.append(
                np.zeros((feature_map or fold).width),
                0 if is_classifier else fold.label.mean,
            )
            loss = (
                _hinge_loss
                if is_classifier
                else partial(
                    _epsilon_insensitive_loss, setting["epsilon"], _TUBE_WIDTH * scale
                )
            )
            problems.append(
                newton.Problem(fold_idx, loss, setting["C"], initial_coefs, feature_map)
            )
            squared_loss = (
                _signed_squared_loss if is_classifier else newton.squared_loss
            )
            warm_start_problems.append(
                replace(problems[-1], loss=squared_loss, cost=setting["C"] / scale)
            )
    warm_starts = newton.minimize(
        design.blocks, warm_start_problems, tolerance=0, passes=1
    )
    problems = [
        replace(problem, start=initial_coefs)
        for problem, initial_coefs in zip(problems, warm_starts)
    ]
    solutions = iter(newton.minimize(design.blocks, problems, tolerance=1e-4))
    models = [
        Machines(rbf_map, kernels, [next(solutions) for _ in settings])
        for rbf_map in rbf_maps
    ]
    return SupportVectorFit(_calibrate(design, models) if is_classifier else models)


def _platt_loss(
    fold: Fold, margin: np.ndarray, label: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute log loss with smoothed targets, which keeps the fit finite for separable classes (Platt, 1999)."""
    n_positive = fold.n_rows * fold.label.mean
    return newton.log_loss(
        margin,
        np.where(
            label == 1, 1 - 1 / (n_positive + 2), 1 / (fold.n_rows - n_positive + 2)
        ),
    )


def _calibrate(design: Design, models: list[Machines]) -> list[Machines]:
    """Apply Platt scaling: fit an increasing sigmoid from each classifier's margins to its training labels."""
    n_settings = len(models[0].kernels)
    selectors = [partial(np.take, indices=[i], axis=1) for i in range(n_settings)]
    initial_coefs = np.array([1.0, 0.0])
    problems = [
        newton.Problem(
            fold_idx,
            partial(_platt_loss, fold),
            _CALIBRATION_COST,
            initial_coefs,
            selector,
        )
        for fold_idx, fold in enumerate(design.folds)
        for selector in selectors
    ]
    with design.blocks.map(
        lambda block: block._replace(x=models[block.fold].margins(block.x))
    ) as margins:
        sigmoids = np.reshape(
            newton.minimize(margins, problems, tolerance=1e-5),
            (len(models), n_settings, 2),
        )
    sigmoids[..., 0] = np.maximum(sigmoids[..., 0], 1e-6)
    return [
        replace(model, calibration=sigmoid) for model, sigmoid in zip(models, sigmoids)
    ]
