"""Newton's method for many penalised linear models at once.

Each pass over the data aggregates the loss, gradient and Hessian of every unconverged model. A whole parameter
grid converges in about ten passes, whereas sequential quasi-Newton fits would take hundreds.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from tamiz.functions import vectors
from tamiz.operators.blocks import Block, Blocks, add_each

log = logging.getLogger(__name__)

MAX_PASSES = 60

# Maps margins and labels to per-row losses and their first and second derivatives.
Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Problem:
    """Minimise |w|^2 / 2 + cost * sum(loss(w . features(x) + b)) + intercept_cost * b on one fold.

    Coefficients are w followed by b. A `features` object shared by several problems is evaluated once for all of them.
    """

    fold: int
    loss: Loss
    cost: float
    start: np.ndarray
    features: Callable[[np.ndarray], np.ndarray] | None = None
    intercept_cost: float = 0.0


def soft_hinge(
    z: np.ndarray, width: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return max(0, z) smoothed over roughly `width` (softplus), and its first two derivatives."""
    grad = vectors.sigmoid(z / width)
    value = np.maximum(z, 0) - width * np.log(np.maximum(grad, 1 - grad))
    return value, grad, grad * (1 - grad) / width


def log_loss(
    margin: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    value, grad, hess = soft_hinge(margin, 1.0)
    return value - target * margin, grad - target, hess


def squared_loss(
    margin: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (margin - target) ** 2 / 2, margin - target, np.ones(len(margin))


class _NewtonState:
    """Damped Newton iteration state for one problem. `trial` holds the coefficients to evaluate next."""

    def __init__(self, problem: Problem):
        self.problem = problem
        self.trial = self.accepted = problem.start
        self.objective, self.expected_gain = np.inf, 0.0

    def advance(
        self, loss: float, gradient: np.ndarray, hessian: np.ndarray, tolerance: float
    ) -> bool:
        """Update `trial` from its aggregated loss, gradient and Hessian. Return whether the problem has converged."""
        cost, weights = self.problem.cost, self.trial[:-1]
        objective = (
            weights @ weights / 2
            + cost * loss
            + self.problem.intercept_cost * self.trial[-1]
        )
        if objective > self.objective:
            # Backtrack to the minimum of the quadratic interpolating both ends of the rejected step.
            step_scale = max(
                0.1,
                self.expected_gain
                / (objective - self.objective + self.expected_gain)
                / 2,
            )
            self.trial = self.accepted + step_scale * (self.trial - self.accepted)
            self.expected_gain *= step_scale
        else:
            objective_grad = cost * gradient + np.append(
                weights, self.problem.intercept_cost
            )
            objective_hess = cost * hessian.astype(float) + np.diag(
                np.append(np.ones(len(weights)), 1e-10)
            )
            step = np.linalg.solve(objective_hess, -objective_grad)
            self.accepted, self.trial = self.trial, self.trial + step
            self.objective, self.expected_gain = objective, -objective_grad @ step
        return self.expected_gain <= tolerance * abs(self.objective)


def minimize(
    blocks: Blocks,
    problems: Sequence[Problem],
    tolerance: float,
    passes: int = MAX_PASSES,
) -> list[np.ndarray]:
    """Return each problem's coefficients, iterating until the expected relative improvement is within `tolerance`."""
    states = [_NewtonState(problem) for problem in problems]
    unconverged = list(range(len(problems)))
    for iteration in range(1, passes + 1):
        trials = {i: states[i].trial for i in unconverged}
        sums = blocks.reduce(
            lambda block, trials=trials: _evaluate(block, problems, trials), add_each
        )
        unconverged = [
            i for i in unconverged if not states[i].advance(*sums[i], tolerance)
        ]
        if not unconverged:
            log.debug("%d models converged in %d passes", len(problems), iteration)
            break
    if unconverged and passes == MAX_PASSES:
        log.warning(
            "%d of %d models did not converge in %d passes",
            len(unconverged),
            len(problems),
            passes,
        )
    return [state.trial for state in states]


def _evaluate(
    block: Block, problems: Sequence[Problem], trials: dict[int, np.ndarray]
) -> dict:
    feature_cache, sums = {}, {}
    for i, coefficients in trials.items():
        problem = problems[i]
        if problem.fold != block.fold:
            continue
        if id(problem.features) not in feature_cache:
            x = problem.features(block.x) if problem.features else block.x
            feature_cache[id(problem.features)] = np.column_stack(
                [x, np.ones(len(x), x.dtype)]
            )
        x = feature_cache[id(problem.features)]
        loss, grad, hess = problem.loss(
            (x @ coefficients.astype(x.dtype)).astype(float), block.y
        )
        # Skip low-curvature rows in the Hessian: they contribute little, and it only affects the steps, not the optimum.
        has_curvature = hess > 1e-4 * hess.max()
        scaled = x[has_curvature] * np.sqrt(hess[has_curvature, None], dtype=x.dtype)
        sums[i] = (
            loss.sum(),
            (grad.astype(x.dtype) @ x).astype(float),
            scaled.T @ scaled,
        )
    return sums
