"""Maximum-likelihood estimation of several logistic models at once, using Newton's method on Spark aggregates.

MLlib needs separate passes for each model, does not expose the covariance matrix, and does not report when the
likelihood has no finite maximum. Here all active models share each pass, and every pass scans all rows.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tamiz.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

_STEP_TOLERANCE = 1e-9
_DEVIANCE_TOLERANCE = 1e-10
_SINGULARITY_TOLERANCE = 1e-12

# Iteration limit. An unscaled Newton step changes a row's log-odds by about 1, and exp(-x) underflows near x = 750.
_HOPELESS_PASSES = 2_000

# The deviance of one row at probability 0.5. A total deviance below this means that the classes are separable.
_EVEN_ODDS_DEVIANCE = 2 * math.log(2)

Blocks = Iterator[np.ndarray]


class Optimum(NamedTuple):
    """The maximum-likelihood solution for one model. The intercept comes first."""

    coefficients: np.ndarray
    covariance: np.ndarray
    deviance: float
    n_rows: int
    n_positive: int


def maximize_likelihoods(
    matrix_df: DataFrame,
    models: Sequence[Sequence[int]],
    initial_coefficients: Sequence[np.ndarray] | None = None,
) -> list[Optimum | None]:
    """Fit each model, returning ``None`` for any that has no unique finite solution.

    ``matrix_df`` must contain finite doubles, with the 0/1 label in the first column. Each model is a list of feature
    column indices, and ``initial_coefficients`` optionally provides warm starts. Raises ``ArithmeticError`` if a
    solver neither converges nor establishes that there is no optimum.
    """
    medians = matrix_df.selectExpr(
        *(f"percentile_approx({name}, 0.5, 100)" for name in matrix_df.columns)
    ).first()
    if medians[0] is None:
        return [None] * len(models)
    initial_coefficients = initial_coefficients or [
        np.zeros(len(columns) + 1) for columns in models
    ]
    solvers = [
        _NewtonSolver([0, *columns], np.array(medians), start)
        for columns, start in zip(models, initial_coefficients)
    ]
    while active_solvers := [solver for solver in solvers if solver.is_moving]:
        for solver, sums in zip(
            active_solvers,
            _sum_over_partitions(
                matrix_df, partial(_likelihood_sums, searches=active_solvers)
            ),
        ):
            solver.advance(sums)
    return [solver.optimum for solver in solvers]


class _NewtonSolver:
    """Newton solver for one model. Columns are centred to keep the matrices well conditioned.

    If the deviance plateaus while the coefficients keep changing, some fitted probabilities are approaching 0 or 1.
    The cause is either an extreme outlier, such as a typo, that still dominates the other rows, or quasi-complete
    separation. The step size then doubles until the two cases can be distinguished.
    """

    def __init__(
        self, columns: Sequence[int], centre: np.ndarray, start: np.ndarray
    ) -> None:
        self.columns = columns
        self.centre = np.r_[0.0, centre[columns[1:]]]
        self.trial = np.r_[start[0] + start @ self.centre, start[1:]]
        self.best = np.zeros(len(columns))
        self.best_mean_deviance = _EVEN_ODDS_DEVIANCE
        self.units: np.ndarray | None = None
        self.passes = 0
        self.stretch = 1
        self.may_stretch = True
        self.is_moving = True
        self.optimum: Optimum | None = None

    def sums(self, block: np.ndarray) -> np.ndarray:
        """Return a block's row count, positive count, deviance, gradient and information matrix at the trial point."""
        x = block[:, self.columns] - self.centre
        x[:, 0] = 1
        sign = 2 * block[:, 0] - 1
        loss = np.logaddexp(0, -sign * (x @ self.trial))
        error_prob = -np.expm1(-loss)
        information = (x.T * (error_prob * np.exp(-loss))) @ x
        return np.r_[
            len(block),
            block[:, 0].sum(),
            2 * loss.sum(),
            (sign * error_prob) @ x,
            information.ravel(),
        ]

    def advance(self, sums: np.ndarray) -> None:
        """Run one iteration using the global sums at the trial point: step, backtrack, converge or stop with no fit."""
        n_terms = len(self.columns)
        (n_rows, n_positive, deviance), gradient = sums[:3], sums[3 : 3 + n_terms]
        self.passes += 1
        if self.passes > _HOPELESS_PASSES:
            raise ArithmeticError(
                f"A logistic fit has not converged after {_HOPELESS_PASSES:,} passes"
            )
        relative_improvement = 1 - deviance / n_rows / self.best_mean_deviance
        if not relative_improvement >= -_DEVIANCE_TOLERANCE:
            self.trial = self.best + (self.trial - self.best) / max(self.stretch, 2)
            self.may_stretch, self.stretch = self.may_stretch and self.stretch == 1, 1
            return
        if not np.isfinite(sums).all():
            raise ArithmeticError(
                "A feature holds values whose squares overflow; correct or rescale them"
            )
        covariance = _invert_information_matrix(
            sums[3 + n_terms :].reshape(n_terms, n_terms)
        )
        if (
            covariance is None
            or n_positive in (0, n_rows)
            or deviance < _EVEN_ODDS_DEVIANCE
        ):
            self.is_moving = False
            return
        if self.units is None:
            self.units = np.sqrt(n_rows * np.diag(covariance))
        step = covariance @ gradient
        self.best, self.best_mean_deviance, self.trial = (
            self.trial,
            deviance / n_rows,
            self.trial + step,
        )
        relative_step = (np.abs(step) / (np.abs(self.trial) + self.units)).max()
        should_double_step = (
            self.may_stretch
            and relative_improvement < _DEVIANCE_TOLERANCE
            and relative_step > 1 / _HOPELESS_PASSES
        )
        self.stretch = 2 * self.stretch if should_double_step else 1
        self.trial = self.best + self.stretch * step
        if relative_step <= _STEP_TOLERANCE:
            self.is_moving = False
            back_transform = np.eye(n_terms)
            back_transform[0] -= self.centre
            self.optimum = Optimum(
                back_transform @ self.trial,
                back_transform @ covariance @ back_transform.T,
                float(deviance),
                int(n_rows),
                int(n_positive),
            )


def _invert_information_matrix(information: np.ndarray) -> np.ndarray | None:
    scale = np.sqrt(np.outer(np.diag(information), np.diag(information)))
    if (
        not (np.isfinite(scale).all() and scale.all())
        or np.linalg.eigvalsh(information / scale)[0] < _SINGULARITY_TOLERANCE
    ):
        return None
    return np.linalg.inv(information / scale) / scale


def _likelihood_sums(
    blocks: Blocks, searches: Sequence[_NewtonSolver]
) -> list[np.ndarray]:
    totals: list[np.ndarray] = []
    for block in blocks:
        block_sums = [solver.sums(block) for solver in searches]
        totals = (
            [total + block_sum for total, block_sum in zip(totals, block_sums)]
            if totals
            else block_sums
        )
    return totals


def _sum_over_partitions(
    matrix_df: DataFrame, reduce_partition: Callable[[Blocks], list[np.ndarray]]
) -> list[np.ndarray]:
    """Reduce each partition to a list of vectors on the executors, then sum the vectors element-wise in Spark."""

    def emit_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            np.array([column.to_numpy() for column in batch.columns]).T
            for batch in batches
            if batch.num_rows
        )
        for index, vector in enumerate(reduce_partition(blocks)):
            positions = np.arange(len(vector))
            yield pa.record_batch(
                {
                    "vector": np.full_like(positions, index),
                    "cell": positions,
                    "part": vector,
                }
            )

    partial_sums_df = matrix_df.mapInArrow(
        emit_partial_sums, "vector bigint, cell bigint, part double"
    )
    vectors: dict[int, list[float]] = {}
    for index, _, total in sorted(
        partial_sums_df.groupBy("vector", "cell").sum("part").collect()
    ):
        vectors.setdefault(index, []).append(total)
    return [np.array(vector) for vector in vectors.values()]
