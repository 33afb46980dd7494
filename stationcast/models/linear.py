"""A direct linear forecaster: one ridge regression on the whole window per future step.

One distributed pass sums the inputs' cross products. These are sufficient statistics for squared
error, so every stage of every target is trained from that single pass.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np

from stationcast.models.stages import Stages, Weights
from stationcast.models.window_set import ABSOLUTE, Windows, WindowSums

# Candidate step sizes for the absolute-error line search, relative to the previous step size.
_LINE_SEARCH_STEPS = np.array([0.0, 0.25, 1.0, 3.0])


@dataclass(frozen=True)
class LinearForecaster:
    """Ridge regression, initialized at and regularized towards the persistence forecast.

    The penalty has the weight of ``ridge`` windows, so its effect shrinks as the data grows.
    """

    ridge: float = 200.0
    steps_per_stage: int = 6

    @staticmethod
    def predict(weights: Weights, windows: Windows) -> np.ndarray:
        """Predict the scaled change at every future step."""
        return _inputs(windows) @ weights["coefficients"]

    def stages(
        self, training: WindowSums, validation: WindowSums, loss: str
    ) -> dict[str, Stages]:
        """Return, per target, an infinite iterator of each stage's weights and validation loss."""
        targets = training.roles.targets
        moments = _Moments.of(training)
        if loss == ABSOLUTE:
            return {
                t: self._absolute_stages(moments, training, validation, t)
                for t in targets
            }
        return {t: self._squared_stages(moments, validation, t) for t in targets}

    def _squared_stages(
        self, moments: "_Moments", validation: WindowSums, target: str
    ) -> Stages:
        """Solve the normal equations by conjugate gradients, a few steps per stage."""
        val_moments = _Moments.of(validation, in_units_of=target)
        hessian = moments.gram + self.ridge * np.eye(len(moments.gram))
        residual = direction = moments.cross[target]
        coefficients = np.zeros_like(residual)
        while True:
            for _ in range(self.steps_per_stage):
                sq_norm = (residual**2).sum(0)
                hessian_dir = hessian @ direction
                step = _safe_divide(sq_norm, (direction * hessian_dir).sum(0))
                coefficients = coefficients + step * direction
                residual = residual - step * hessian_dir
                direction = (
                    residual + _safe_divide((residual**2).sum(0), sq_norm) * direction
                )
            yield {"coefficients": coefficients}, val_moments.rmse(coefficients, target)

    def _absolute_stages(
        self,
        moments: "_Moments",
        training: WindowSums,
        validation: WindowSums,
        target: str,
    ) -> Stages:
        """Minimize absolute error by descent preconditioned with the Gram matrix, one pass per stage.

        Each pass tries several step sizes and keeps the best, so the objective never increases.
        """
        preconditioner = np.linalg.inv(
            moments.gram + self.ridge * np.eye(len(moments.gram))
        )
        direction = preconditioner @ moments.cross[target]
        coefficients = np.zeros_like(direction)
        outputs = np.arange(direction.shape[1])
        step_size = np.ones(len(outputs))
        while True:
            trials = (
                coefficients + _LINE_SEARCH_STEPS[:, None, None] * step_size * direction
            )
            totals = training.add_up(partial(_sum_absolute_loss_terms, trials, target))
            totals = totals.reshape(len(trials), -1, len(outputs))
            best = (totals[:, -1] + self.ridge / 2 * (trials**2).sum(1)).argmin(0)
            coefficients = trials[best, :, outputs].T
            direction = preconditioner @ (
                totals[best, :-1, outputs].T - self.ridge * coefficients
            )
            step_size *= np.maximum(_LINE_SEARCH_STEPS[best], 0.1)
            weights = {"coefficients": coefficients}
            yield weights, validation.loss(
                partial(self.predict, weights), target, ABSOLUTE
            )


@dataclass(frozen=True)
class _Moments:
    """Least-squares sufficient statistics: X'X, and X'Y and the sum of squared changes per target."""

    gram: np.ndarray
    cross: dict[str, np.ndarray]
    squares: dict[str, float]
    count: int

    @classmethod
    def of(cls, windows: WindowSums, in_units_of: str | None = None) -> "_Moments":
        targets = windows.roles.targets
        steps = windows.roles.span.future

        def compute_gram(batch: Windows) -> np.ndarray:
            matrix = _inputs(batch, *map(batch.change, targets))
            if in_units_of:
                matrix *= batch.at_origin(f"{in_units_of}_spread")
            return (matrix.T @ matrix).ravel()

        total = windows.add_up(
            lambda partition: sum(map(compute_gram, partition.batches(2048)))
        )
        total = total.reshape(round(len(total) ** 0.5), -1)
        input_cols = slice(len(targets) * steps, None)
        target_cols = {
            target: slice(i * steps, (i + 1) * steps)
            for i, target in enumerate(targets)
        }
        cross = {
            target: total[input_cols, cols] for target, cols in target_cols.items()
        }
        squares = {
            target: np.trace(total[cols, cols]) for target, cols in target_cols.items()
        }
        return cls(total[input_cols, input_cols], cross, squares, windows.count)

    def rmse(self, coefficients: np.ndarray, target: str) -> float:
        explained = (
            coefficients * (2 * self.cross[target] - self.gram @ coefficients)
        ).sum()
        n_values = self.count * coefficients.shape[1]
        return float(np.sqrt(max(self.squares[target] - explained, 0.0) / n_values))


def _inputs(windows: Windows, *leading: np.ndarray) -> np.ndarray:
    """Build the design matrix: any ``leading`` columns, the flattened window and an intercept."""
    static = windows.at_origin(*windows.roles.static)
    intercept = np.ones(len(windows))
    parts = [*leading, windows.past(), windows.future(), static, intercept]
    return np.hstack([part.reshape(len(windows), -1) for part in parts])


def _sum_absolute_loss_terms(
    trials: np.ndarray, target: str, windows: Windows
) -> np.ndarray:
    """For each trial, sum the negative gradient and, in the last row, the absolute error."""
    stacked_trials = np.hstack(trials)
    totals = np.zeros((len(stacked_trials) + 1, stacked_trials.shape[1]))
    for batch in windows.batches():
        inputs = _inputs(batch)
        errors = np.tile(batch.change(target), len(trials)) - inputs @ stacked_trials
        totals[:-1] += inputs.T @ np.sign(errors)
        totals[-1] += np.abs(errors).sum(0)
    return np.stack(np.hsplit(totals, len(trials))).ravel()


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator > 0
    )
