"""Diagnostics for a fitted logistic regression: calibration, collinearity and influential rows.

The per-row measures use the one-step deletion formulas of Pregibon (1981). The covariance matrix is inlined as
literals, so they are plain projections that need no refit or shuffle.
"""

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tamiz.functions.numbers import finite_or_null, linear_combination, sigmoid
from tamiz.functions.sql import (
    any_of,
    with_columns,
    ident,
    quote_identifiers,
    literal,
    aliased_columns,
)
from tamiz.functions.tails import chi_square_sf, f_quantile, format_p_value
from tamiz.models.logistic import LogisticFit
from tamiz.operators.ordering import with_running_totals
from tamiz.operators.reshape import evaluate_once
from tamiz.runtime import create_small_df


def hosmer_lemeshow(
    scored: DataFrame, label: str, prob: str, groups: int = 10
) -> DataFrame:
    """Run the Hosmer-Lemeshow test, comparing observed and expected positives by quantile of predicted probability.

    Tied probabilities share a group. Returns one row per non-empty ``group_no``, each with the overall chi-square test
    across all groups and both classes.
    """
    scores = scored.selectExpr(f"{ident(prob)} AS p", f"bigint({ident(label)}) AS y")
    ranked = with_running_totals(
        scores.groupBy("p").agg(*aliased_columns(n="count(*)", positives="sum(y)")),
        ["n"],
        ["p"],
    )
    group_index = " + ".join(
        f"int((n_total - 1) * {cut} DIV {groups} < n_before)"
        for cut in range(1, groups)
    )
    group_totals = (
        with_columns(ranked, group_no=f"1 + {group_index}")
        .groupBy("group_no")
        .agg(
            *aliased_columns(
                n_rows="sum(n)",
                observed="sum(positives)",
                expected="sum(n * p)",
                expected_others="sum(n * (1 - p))",
            )
        )
    )
    rows = sorted(group_totals.collect())
    statistic = math.fsum(
        (row.observed - row.expected) ** 2 / expected
        for row in rows
        for expected in (row.expected, row.expected_others)
        if expected > 0
    )
    dof = len(rows) - 2
    test_result = (
        statistic,
        dof,
        format_p_value(chi_square_sf(statistic, dof)) if dof >= 1 else None,
    )
    schema = "group_no int, n_rows bigint, observed bigint, expected double, statistic double, df int, p_value double"
    return create_small_df(
        scored.sparkSession, [(*row[:4], *test_result) for row in rows], schema
    )


def variance_inflation(
    spark: SparkSession, fits: Mapping[str, LogisticFit], threshold: float = 5.0
) -> DataFrame:
    """Compute each term's variance inflation factor (VIF) from the correlation matrix of the coefficient estimates."""
    rows = []
    for name, fit in fits.items():
        covariance = fit.covariance[1:, 1:]
        std_errors = np.sqrt(np.diag(covariance))
        vifs = np.maximum(
            np.diag(np.linalg.inv(covariance / np.outer(std_errors, std_errors))), 1.0
        ).tolist()
        rows += [
            (name, term, vif, vif >= threshold) for term, vif in zip(fit.features, vifs)
        ]
    return create_small_df(
        spark, rows, "model string, term string, vif double, is_collinear boolean"
    )


def leverage_and_cooks(df: DataFrame, fit: LogisticFit, key: str) -> DataFrame:
    """Compute each training row's leverage and Cook's distance.

    Flags leverage above twice the mean and Cook's distance above 1.
    """
    return _with_residuals(df, fit).select(
        ident(key),
        *aliased_columns(
            probability=sigmoid("_log_odds"),
            leverage="_leverage",
            cooks_distance="_cooks",
            high_leverage=f"_leverage > {literal(2 * len(fit.terms) / fit.n_rows)}",
            high_cooks="coalesce(_cooks > 1, FALSE)",
        ),
    )


def influence_measures(df: DataFrame, fit: LogisticFit, key: str) -> DataFrame:
    """Estimate each training row's leave-one-out influence. Undefined measures are null and never flag a row."""
    n_terms = len(fit.terms)
    residual_dof = fit.residual_df
    deviance = literal(fit.deviance)
    rows = with_columns(
        _with_residuals(df, fit),
        _squared="2 * (log1p(exp(-abs(_margin))) + greatest(-_margin, 0))",
    )
    rows = with_columns(
        rows,
        _scaled="try_divide(_sign * sqrt(_squared), 1 - _leverage)",
        _variance=f"try_divide({deviance} - try_divide(_squared, 1 - _leverage), {residual_dof - 1})",
    )
    dfbetas = {
        f"dfbetas_{term}": f"try_divide(_pull_{index} * sqrt(_weight) * _scaled, sqrt(_variance * {literal(variance)}))"
        for index, (term, variance) in enumerate(
            zip(fit.terms, np.diag(fit.covariance))
        )
    }
    measures = {
        "student_residual": "_sign * sqrt(_squared + try_divide(_leverage * _pearson_squared, 1 - _leverage))",
        "dffits": "try_divide(_scaled * sqrt(_leverage), sqrt(_variance))",
        "cov_ratio": f"try_divide(pow(_variance * {residual_dof} / {deviance}, {n_terms}), 1 - _leverage)",
        **dfbetas,
    }
    flag_conditions = [
        *(f"abs({ident(name)}) > 1" for name in dfbetas),
        f"abs(dffits) > {literal(3 * math.sqrt(n_terms / residual_dof))}",
        f"abs(1 - cov_ratio) > {literal(3 * n_terms / residual_dof)}",
        f"_leverage > {literal(3 * n_terms / fit.n_rows)}",
        f"_cooks > {literal(f_quantile(0.5, n_terms, residual_dof))}",
    ]
    rows = with_columns(
        with_columns(rows, measures),
        {name: finite_or_null(ident(name)) for name in measures},
    )
    return rows.select(
        *quote_identifiers([key, *measures]),
        *aliased_columns(is_influential=f"coalesce({any_of(flag_conditions)}, FALSE)"),
    )


def influential_rows(df: DataFrame, fit: LogisticFit, key: str) -> DataFrame:
    """Return ``influence_measures`` for only the rows flagged as influential."""
    return (
        evaluate_once(influence_measures(df, fit, key), "is_influential", "_keep")
        .filter("_keep")
        .drop("_keep")
    )


def _with_residuals(df: DataFrame, fit: LogisticFit) -> DataFrame:
    """Add the intermediate columns shared by ``leverage_and_cooks`` and ``influence_measures``.

    ``_pull_<i>`` is the dot product of the row's regressors with row i of the covariance matrix.
    """
    cov_products = {
        f"_pull_{index}": linear_combination(cov_row, fit.regressors)
        for index, cov_row in enumerate(fit.covariance)
    }
    rows = with_columns(
        df, cov_products, _log_odds=fit.log_odds(), _sign=f"2D * {ident(fit.label)} - 1"
    )
    rows = with_columns(
        rows,
        _margin="_sign * _log_odds",
        _weight=f"{sigmoid('_log_odds')} * {sigmoid('-_log_odds')}",
    )
    quadratic_form = " + ".join(
        f"{product} * {regressor}"
        for product, regressor in zip(cov_products, fit.regressors)
    )
    rows = with_columns(
        rows,
        _leverage=f"_weight * ({quadratic_form})",
        _pearson_squared="exp(-_margin)",
    )
    cooks = f"try_divide(_pearson_squared * _leverage, {len(fit.terms)} * (1 - _leverage) * (1 - _leverage))"
    return with_columns(rows, _cooks=finite_or_null(cooks))
