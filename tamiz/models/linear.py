"""Ordinary least squares and ridge regression, solved from a covariance matrix computed in one aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tamiz.functions.numbers import linear_combination
from tamiz.functions.sql import with_columns, ident, literal, aliased_columns
from tamiz.functions.tails import f_sf, format_p_value, t_two_sided_p_value
from tamiz.models.patterns import row_weight
from tamiz.operators.selection import drop_null_rows
from tamiz.runtime import collect_bounded, create_small_df

INTERCEPT = "intercept"
MAX_TERMS = 10_000

# Columns are treated as linearly dependent if their correlation matrix has an eigenvalue below this.
_SINGULARITY_TOLERANCE = 1e-12

_SHIFT_SAMPLE_ROWS = 25

_SUMMARY_SCHEMA = (
    "term string, estimate double, std_error double, t_value double, p_value double, n_rows bigint,"
    " r_squared double, adj_r_squared double, residual_se double, f_statistic double, f_p_value double"
)


class ScatterMatrix(NamedTuple):
    """The number of complete rows, their column means, and their centred sums of cross-products."""

    n_rows: int
    means: np.ndarray
    products: np.ndarray


def compute_scatter_matrix(df: DataFrame, cols: Sequence[str]) -> ScatterMatrix:
    """Compute the scatter matrix of the complete rows in one pass, weighting deduplicated rows by their counts.

    Each column is shifted by the median of a small sample. This avoids catastrophic cancellation with large offsets
    and makes the sums of a constant column exactly 0. Each matrix row is aggregated as its own group, so the number
    of aggregate expressions is linear rather than quadratic in the number of columns.
    """
    aliases = [f"x{index}" for index in range(len(cols))]
    cast_exprs = {
        name: f"double({ident(column)})" for name, column in zip(aliases, cols)
    }
    values_df = drop_null_rows(df, cols).select(
        *aliased_columns(cast_exprs, weight=row_weight(df))
    )
    sample_rows = values_df.drop("weight").take(_SHIFT_SAMPLE_ROWS)
    if not sample_rows:
        return ScatterMatrix(0, np.zeros(len(cols)), np.zeros((len(cols), len(cols))))
    shifts = np.median(np.array(sample_rows), axis=0)
    shifted_df = with_columns(
        values_df,
        {name: f"{name} - {literal(shift)}" for name, shift in zip(aliases, shifts)},
    )
    products_sql = ", ".join(f"sum(weight * x * {name})" for name in aliases)
    matrix_rows = sorted(
        shifted_df.selectExpr(
            "*", f"posexplode(array({', '.join(aliases)})) AS (line, x)"
        )
        .groupBy("line")
        .agg(
            *aliased_columns(
                n="sum(weight)",
                total="sum(weight * x)",
                products=f"array({products_sql})",
            )
        )
        .collect()
    )
    n_rows = matrix_rows[0].n
    totals = np.array([row.total for row in matrix_rows])
    centred = (
        np.array([row.products for row in matrix_rows])
        - np.outer(totals, totals) / n_rows
    )
    return ScatterMatrix(n_rows, shifts + totals / n_rows, (centred + centred.T) / 2)


@dataclass(frozen=True)
class LinearFit:
    """An ordinary least-squares fit. The intercept comes first in ``coefficients`` and ``std_errors``."""

    features: tuple[str, ...]
    coefficients: np.ndarray
    std_errors: np.ndarray
    n_rows: int
    residual_squares: float
    total_squares: float

    @property
    def residual_df(self) -> int:
        """Residual degrees of freedom: the number of rows minus the number of coefficients."""
        return self.n_rows - len(self.coefficients)


def fit_linear_regression(
    df: DataFrame, label: str, features: Sequence[str]
) -> LinearFit | None:
    """Fit OLS on the complete rows. Return ``None`` if the system is singular or has no residual degrees of freedom."""
    n_rows, means, scatter = compute_scatter_matrix(df, [*features, label])
    residual_dof = n_rows - len(features) - 1
    scales = np.sqrt(np.diag(scatter)[:-1])
    if residual_dof < 1 or not (np.isfinite(scatter).all() and scales.all()):
        return None
    correlations = scatter[:-1, :-1] / np.outer(scales, scales)
    if np.linalg.eigvalsh(correlations)[0] < _SINGULARITY_TOLERANCE:
        return None
    inverse = np.linalg.inv(correlations) / np.outer(scales, scales)
    slopes = inverse @ scatter[:-1, -1]
    residual_squares = max(scatter[-1, -1] - slopes @ scatter[:-1, -1], 0.0)
    unscaled_variances = np.r_[
        1 / n_rows + means[:-1] @ inverse @ means[:-1], np.diag(inverse)
    ]
    return LinearFit(
        features=tuple(features),
        coefficients=np.r_[means[-1] - slopes @ means[:-1], slopes],
        std_errors=np.sqrt(unscaled_variances * residual_squares / residual_dof),
        n_rows=n_rows,
        residual_squares=float(residual_squares),
        total_squares=float(scatter[-1, -1]),
    )


def linear_summary(spark: SparkSession, fit: LinearFit | None) -> DataFrame:
    """Return one row per term with its t-test and the model-level statistics, or no rows if ``fit`` is ``None``."""
    if fit is None:
        return create_small_df(spark, [], _SUMMARY_SCHEMA)
    residual_variance = fit.residual_squares / fit.residual_df
    r_squared = adj_r_squared = f_statistic = f_p_value = None
    if fit.total_squares:
        r_squared = 1 - fit.residual_squares / fit.total_squares
        adj_r_squared = 1 - residual_variance * (fit.n_rows - 1) / fit.total_squares
    if residual_variance:
        f_statistic = (
            (fit.total_squares - fit.residual_squares)
            / len(fit.features)
            / residual_variance
        )
        f_p_value = format_p_value(
            f_sf(f_statistic, len(fit.features), fit.residual_df)
        )
    model_stats = (
        fit.n_rows,
        r_squared,
        adj_r_squared,
        residual_variance**0.5,
        f_statistic,
        f_p_value,
    )
    rows = []
    for term, estimate, std_error in zip(
        [INTERCEPT, *fit.features], fit.coefficients, fit.std_errors
    ):
        t_test = (
            (
                estimate / std_error,
                format_p_value(
                    t_two_sided_p_value(estimate / std_error, fit.residual_df)
                ),
            )
            if std_error
            else (None, None)
        )
        rows.append((term, estimate, std_error, *t_test, *model_stats))
    return create_small_df(spark, rows, _SUMMARY_SCHEMA)


@dataclass(frozen=True)
class LinearModel:
    """A linear model that can be saved and loaded. ``coefficients`` is empty if no model could be fitted."""

    coefficients: dict[str, float]
    n_rows: int

    def score(self) -> str:
        """Return the SQL scoring expression. Terms are summed in name order so a reloaded model scores identically."""
        if not self.coefficients:
            return "double(NULL)"
        terms, weights = zip(*sorted(self.coefficients.items()))
        return linear_combination(
            weights, ("1" if term == INTERCEPT else ident(term) for term in terms)
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the coefficients as a DataFrame, which can be written out to save the model."""
        rows = [
            (term, coefficient, self.n_rows)
            for term, coefficient in self.coefficients.items()
        ]
        return create_small_df(
            spark, rows, "term string, coefficient double, n_rows bigint"
        )

    @classmethod
    def from_fit(cls, fit: LinearFit | None) -> "LinearModel":
        """Build a scoring model from a least-squares fit."""
        return (
            cls(
                dict(zip([INTERCEPT, *fit.features], fit.coefficients.tolist())),
                fit.n_rows,
            )
            if fit
            else cls({}, 0)
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "LinearModel":
        """Load a model from the output of ``to_table``."""
        rows = collect_bounded(table, MAX_TERMS, "model terms")
        return cls(
            {row.term: row.coefficient for row in rows}, rows[0].n_rows if rows else 0
        )


def fit_ridge_classifier(
    df: DataFrame, label: str, features: Sequence[str], alpha: float = 1.0
) -> LinearModel:
    """Fit ridge regression to a 0/1 label recoded as -1/+1, with L2 penalty ``alpha`` on the unscaled slopes."""
    n_rows, means, scatter = compute_scatter_matrix(
        with_columns(df, {label: f"2 * {ident(label)} - 1"}), [*features, label]
    )
    if not n_rows:
        return LinearModel({}, 0)
    slopes = np.linalg.solve(
        scatter[:-1, :-1] + alpha * np.eye(len(features)), scatter[:-1, -1]
    )
    intercept = float(means[-1] - slopes @ means[:-1])
    return LinearModel(
        {INTERCEPT: intercept, **dict(zip(features, slopes.tolist()))}, n_rows
    )
