"""Logistic, least-squares, ridge and lasso regression."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tamiz.functions import numeric, sql, vectors
from tamiz.learning import newton
from tamiz.learning.design import Design, Fold, append_predictions
from tamiz.operators.blocks import Block

_LASSO_SWEEPS = 10_000

# Small models predict in plain SQL. With more terms the generated method is too long for the JVM to compile.
_MAX_SQL_TERMS = 32


@dataclass(frozen=True)
class LinearFit:
    """Fitted linear models: one matrix per fold, with a row per setting holding the coefficients, then the intercept."""

    coefficients: list[np.ndarray]
    is_logistic: bool = False

    def predict(self, df: DataFrame) -> DataFrame:
        models, *other_folds = self.coefficients
        if other_folds or models.size > _MAX_SQL_TERMS:
            return append_predictions(df, self._predict_fold)
        inverse_link = "1 / (1 + exp(-({})))" if self.is_logistic else "{}"
        margins = (
            f"{numeric.dot('x', model[:-1])} + {sql.literal(model[-1])}"
            for model in models
        )
        return df.selectExpr(
            "*", f"{sql.array(map(inverse_link.format, margins))} AS predictions"
        ).drop("x")

    def _predict_fold(self, fold: int, x: np.ndarray) -> np.ndarray:
        margins = x @ self.coefficients[fold][:, :-1].T + self.coefficients[fold][:, -1]
        return vectors.sigmoid(margins) if self.is_logistic else margins


def _balanced_log_loss(
    fold: Fold, margin: np.ndarray, label: np.ndarray
) -> tuple[np.ndarray, ...]:
    weights = fold.balanced_weights(label)
    return tuple(weights * term for term in newton.log_loss(margin, label))


def fit_logistic(design: Design, settings: Sequence[dict]) -> LinearFit:
    """Fit class-balanced logistic regressions. Each setting's `C` scales the summed loss relative to the L2 penalty."""
    problems = [
        newton.Problem(
            fold_idx,
            partial(_balanced_log_loss, fold),
            setting["C"],
            np.zeros(fold.width + 1),
        )
        for fold_idx, fold in enumerate(design.folds)
        for setting in settings
    ]
    solutions = iter(newton.minimize(design.blocks, problems, tolerance=1e-11))
    return LinearFit(
        [np.array([next(solutions) for _ in settings]) for _ in design.folds],
        is_logistic=True,
    )


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for least squares: means and covariances of the features and the label (last)."""

    n_rows: int
    means: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, design: Design) -> list["Moments"]:
        """Compute the moments of every fold in a single pass."""
        fold_means = [np.append(fold.means, fold.label.mean) for fold in design.folds]

        def compute_cross_products(block: Block) -> dict:
            centred = np.column_stack([block.x, block.y]) - fold_means[block.fold]
            return {block.fold: centred.T @ centred}

        sums = design.blocks.reduce(compute_cross_products)
        return [
            cls(fold.n_rows, fold_means[i], sums[i] / fold.n_rows)
            for i, fold in enumerate(design.folds)
        ]

    def ridge(self, alpha: float) -> np.ndarray:
        """Minimise the sum of squared errors + alpha * |w|^2, returning the minimum-norm solution if not unique."""
        penalised = self.covariance[:-1, :-1] + alpha / self.n_rows * np.eye(
            len(self.means) - 1
        )
        return self._with_intercept(
            np.linalg.pinv(penalised, 1e-12, hermitian=True) @ self.covariance[:-1, -1]
        )

    def lasso(self, alpha: float) -> np.ndarray:
        """Minimise half the mean squared error + alpha * sum(|w|) by coordinate descent."""
        gram = self.covariance[:-1, :-1]
        cov_xy = self.covariance[:-1, -1]
        weights = np.zeros(len(cov_xy))
        for _ in range(_LASSO_SWEEPS):
            prev_weights = weights.copy()
            for j in np.flatnonzero(gram.diagonal() > 0):
                residual_cov = cov_xy[j] - gram[j] @ weights + gram[j, j] * weights[j]
                weights[j] = (
                    residual_cov - np.clip(residual_cov, -alpha, alpha)
                ) / gram[j, j]
            if np.abs(weights - prev_weights).max() <= 1e-14 * np.abs(weights).max():
                break
        return self._with_intercept(weights)

    def mean_squared_error(self, coefficients: np.ndarray) -> float:
        residual = np.append(coefficients[:-1], -1)
        return max(0.0, float(residual @ self.covariance @ residual))

    def _with_intercept(self, weights: np.ndarray) -> np.ndarray:
        return np.append(weights, self.means[-1] - weights @ self.means[:-1])


def fit_ridge(design: Design, settings: Sequence[dict]) -> LinearFit:
    """Fit a ridge regression for each setting of `alpha`, or ordinary least squares if it is omitted."""
    return LinearFit(
        [
            np.array([moments.ridge(setting.get("alpha", 0)) for setting in settings])
            for moments in Moments.of(design)
        ]
    )


def fit_lasso(design: Design, settings: Sequence[dict]) -> LinearFit:
    return LinearFit(
        [
            np.array([moments.lasso(setting["alpha"]) for setting in settings])
            for moments in Moments.of(design)
        ]
    )
