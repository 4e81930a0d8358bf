"""Unpenalised logistic regression: fitting, coefficient tests, backward selection and model comparison."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tamiz.functions.numbers import linear_combination, sigmoid
from tamiz.functions.sql import with_columns, quote_identifiers
from tamiz.functions.tails import (
    chi_square_sf,
    normal_two_sided_p_value,
    format_p_value,
)
from tamiz.models.linear import INTERCEPT
from tamiz.models.newton import maximize_likelihoods
from tamiz.operators.selection import drop_null_rows
from tamiz.runtime import checkpoint, create_small_df


@dataclass(frozen=True)
class LogisticFit:
    """A maximum-likelihood fit of a 0/1 ``label``. The intercept comes first in ``coefficients`` and ``covariance``."""

    label: str
    features: tuple[str, ...]
    coefficients: np.ndarray
    covariance: np.ndarray
    deviance: float
    n_rows: int
    n_positive: int

    @property
    def terms(self) -> list[str]:
        """The name of each coefficient."""
        return [INTERCEPT, *self.features]

    @property
    def residual_df(self) -> int:
        """Residual degrees of freedom: the number of rows minus the number of coefficients."""
        return self.n_rows - len(self.terms)

    @property
    def aic(self) -> float:
        """Akaike information criterion: the deviance plus twice the number of coefficients."""
        return self.deviance + 2 * len(self.terms)

    @property
    def null_deviance(self) -> float:
        """The deviance of the intercept-only model."""
        return -2 * sum(
            n * math.log(n / self.n_rows)
            for n in (self.n_positive, self.n_rows - self.n_positive)
        )

    @property
    def regressors(self) -> list[str]:
        """The SQL expression that each coefficient multiplies."""
        return ["1", *quote_identifiers(self.features)]

    def log_odds(self) -> str:
        """Return the SQL expression for the linear predictor."""
        return linear_combination(self.coefficients, self.regressors)

    def probability(self) -> str:
        """Return the SQL expression for the positive-class probability."""
        return sigmoid(self.log_odds())

    def restricted(self, features: Sequence[str]) -> np.ndarray:
        """Approximate the coefficients of the submodel restricted to ``features``, without refitting."""
        kept_idx = [0, *(self.features.index(name) + 1 for name in features)]
        dropped_idx = [
            index for index in range(len(self.terms)) if index not in kept_idx
        ]
        multipliers = np.linalg.solve(
            self.covariance[np.ix_(dropped_idx, dropped_idx)],
            self.coefficients[dropped_idx],
        )
        return (
            self.coefficients[kept_idx]
            - self.covariance[np.ix_(kept_idx, dropped_idx)] @ multipliers
        )


class EliminationStep(NamedTuple):
    """One step of backward elimination: the dropped term, the remaining terms, and their fit."""

    dropped: str | None
    terms: tuple[str, ...]
    fit: LogisticFit


def logistic_regressions(
    df: DataFrame,
    label: str,
    models: Mapping[str, Sequence[str]],
    parent: LogisticFit | None = None,
) -> dict[str, LogisticFit]:
    """Fit one model per feature list in shared passes, using only the rows that are complete for every model.

    Models without a unique finite solution are omitted. ``df`` is scanned once per pass, so materialise it first if it
    is expensive to compute. A ``parent`` fit with all the features provides a warm start, saving about half the passes.
    """
    cols = list(
        dict.fromkeys(
            [label, *(name for features in models.values() for name in features)]
        )
    )
    matrix_df = drop_null_rows(df, cols).selectExpr(
        *(f"double({c}) AS x{index}" for index, c in enumerate(quote_identifiers(cols)))
    )
    feature_indices = [
        [cols.index(name) for name in features] for features in models.values()
    ]
    optima = maximize_likelihoods(
        matrix_df,
        feature_indices,
        parent and list(map(parent.restricted, models.values())),
    )
    return {
        name: LogisticFit(label, tuple(features), *optimum)
        for (name, features), optimum in zip(models.items(), optima)
        if optimum is not None
    }


def fit_logistic_regression(
    df: DataFrame, label: str, features: Sequence[str]
) -> LogisticFit | None:
    """Fit a single model. Return ``None`` if its features are collinear or separate the classes."""
    return logistic_regressions(df, label, {label: features}).get(label)


def stepwise_backward(
    df: DataFrame, label: str, terms: Mapping[str, Sequence[str]]
) -> list[EliminationStep]:
    """Run backward elimination, dropping the term whose removal lowers AIC most until AIC stops improving.

    ``terms`` maps each term to its columns, so a factor is dropped as a unit. Ties go to the earlier term. All
    candidates in a step share the same passes. The first step is the full model; if that can't be fitted, the result
    is empty.

    Dropping terms never reduces deviance, so a candidate's deviance at an earlier step is a lower bound. Candidates
    that can't improve AIC even at that bound are not refitted, which does not affect the result.
    """

    def get_columns(names: Sequence[str]) -> list[str]:
        return [column for name in names for column in terms[name]]

    complete_df = checkpoint(
        drop_null_rows(
            df.select(*quote_identifiers([label, *get_columns(list(terms))]))
        )
    )
    full_fit = fit_logistic_regression(complete_df, label, get_columns(list(terms)))
    if full_fit is None:
        return []
    steps = [EliminationStep(None, tuple(terms), full_fit)]
    deviance_bounds = dict.fromkeys(terms, -math.inf)
    while candidate_terms := [
        name
        for name in steps[-1].terms
        if deviance_bounds[name] - 2 * len(terms[name]) < steps[-1].fit.deviance
    ]:
        remaining_terms = {
            dropped: tuple(name for name in steps[-1].terms if name != dropped)
            for dropped in candidate_terms
        }
        candidate_models = {
            dropped: get_columns(remaining)
            for dropped, remaining in remaining_terms.items()
        }
        fits = logistic_regressions(
            complete_df, label, candidate_models, parent=steps[-1].fit
        )
        if failed := sorted(candidate_models.keys() - fits.keys()):
            raise ArithmeticError(
                f"No fit was found without {failed[0]}, although the model with it has one"
            )
        deviance_bounds |= {dropped: fit.deviance for dropped, fit in fits.items()}
        term_to_drop = min(fits, key=lambda dropped: fits[dropped].aic)
        if fits[term_to_drop].aic >= steps[-1].fit.aic:
            break
        steps.append(
            EliminationStep(
                term_to_drop, remaining_terms[term_to_drop], fits[term_to_drop]
            )
        )
    return steps


def step_table(spark: SparkSession, steps: Sequence[EliminationStep]) -> DataFrame:
    """Return one row per backward elimination step."""
    rows = [
        (
            step_no,
            step.dropped,
            ",".join(step.terms),
            step.fit.deviance,
            step.fit.aic,
            step is steps[-1],
        )
        for step_no, step in enumerate(steps)
    ]
    schema = "step_no int, dropped string, terms string, deviance double, aic double, is_final boolean"
    return create_small_df(spark, rows, schema)


def coefficient_table(
    spark: SparkSession, fits: Mapping[str, LogisticFit]
) -> DataFrame:
    """Return each model's coefficient estimates with their standard errors and Wald tests."""
    rows = [
        (
            name,
            term,
            estimate,
            std_error,
            estimate / std_error,
            format_p_value(normal_two_sided_p_value(estimate / std_error)),
            fit.n_rows,
        )
        for name, fit in fits.items()
        for term, estimate, std_error in zip(
            fit.terms, fit.coefficients, np.sqrt(np.diag(fit.covariance))
        )
    ]
    stats_schema = "estimate double, std_error double, z_value double, p_value double"
    return create_small_df(
        spark, rows, f"model string, term string, {stats_schema}, n_rows bigint"
    )


def odds_ratios(spark: SparkSession, fits: Mapping[str, LogisticFit]) -> DataFrame:
    """Return ``coefficient_table`` with the odds ratio for a one-unit increase in each term."""
    return with_columns(coefficient_table(spark, fits), odds_ratio="exp(estimate)")


def compare_deviance(spark: SparkSession, fits: Mapping[str, LogisticFit]) -> DataFrame:
    """Compare each model's deviance with the previous one's. The chi-square test is reported only for nested models."""
    rows, previous = [], None
    for ordinal, (name, fit) in enumerate(fits.items(), 1):
        dof_change = deviance_change = p_value = None
        if previous is not None:
            previous_features = set(previous.features)
            current_features = set(fit.features)
            dof_change = previous.residual_df - fit.residual_df
            deviance_change = (
                0.0
                if previous_features == current_features
                else previous.deviance - fit.deviance
            )
            if (
                previous_features < current_features
                or current_features < previous_features
            ):
                p_value = format_p_value(
                    chi_square_sf(abs(deviance_change), abs(dof_change))
                )
        model_stats = (fit.residual_df, fit.deviance, fit.null_deviance, fit.aic)
        rows.append((ordinal, name, *model_stats, dof_change, deviance_change, p_value))
        previous = fit
    schema = (
        "ordinal int, model string, resid_df bigint, deviance double, null_deviance double, aic double,"
        " df_change int, deviance_change double, p_value double"
    )
    return create_small_df(spark, rows, schema)
