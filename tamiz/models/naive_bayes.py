"""Naive Bayes for mixed numeric and categorical predictors.

MLlib's version supports one predictor type at a time, uses the population variance, and can't score incomplete rows.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from tamiz.functions.numbers import is_finite, sigmoid
from tamiz.functions.sql import ident, is_in, literal, map_lookup, aliased_columns
from tamiz.operators.selection import non_finite_to_null
from tamiz.runtime import create_small_df

# Used for a level never observed in a class, so that a single predictor can't force the class probability to zero.
UNSEEN_LEVEL_PROBABILITY = 0.001

# Values are clipped to this magnitude before squaring, so that sums of squares don't overflow.
_MAX_MAGNITUDE = 1e100


class GaussianParams(NamedTuple):
    """The mean and sample standard deviation of a numeric predictor in one class."""

    mean: float | None
    sd: float | None


class ClassStats(NamedTuple):
    """The prior, Gaussian parameters and categorical level probabilities of one class."""

    prior: float
    normals: Mapping[str, GaussianParams]
    shares: Mapping[str, Mapping[Any, float]]


@dataclass(frozen=True)
class NaiveBayes:
    """A binary classifier that assumes predictors are conditionally independent given the class."""

    negative: ClassStats
    positive: ClassStats

    def probability(self) -> str:
        """Return the SQL expression for the positive-class probability.

        Missing values, unknown levels and predictors with zero or undefined variance in either class are skipped.
        """
        log_odds = [literal(math.log(self.positive.prior / self.negative.prior))]
        for name, positive in self.positive.normals.items():
            negative = self.negative.normals[name]
            if all(
                params.sd and math.isfinite(params.sd)
                for params in (negative, positive)
            ):
                log_odds.append(_normal_log_ratio(ident(name), negative, positive))
        for name, positive_probs in self.positive.shares.items():
            negative_probs = self.negative.shares[name]
            ratios = {
                level: (positive_probs[level] or UNSEEN_LEVEL_PROBABILITY)
                / (negative_probs[level] or UNSEEN_LEVEL_PROBABILITY)
                for level in positive_probs
            }
            log_odds.append(
                map_lookup(
                    ident(name),
                    {level: math.log(ratio) for level, ratio in ratios.items()},
                    "0D",
                )
            )
        return sigmoid(" + ".join(log_odds))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the priors, means, standard deviations and level probabilities of both classes."""
        rows = []
        for label, stats in enumerate((self.negative, self.positive)):
            rows.append((label, None, None, "prior", stats.prior))
            for name, params in stats.normals.items():
                rows += [
                    (label, name, None, "mean", params.mean),
                    (label, name, None, "sd", params.sd),
                ]
            for name, level_probs in stats.shares.items():
                rows += [
                    (label, name, str(level), "share", prob)
                    for level, prob in level_probs.items()
                ]
        return create_small_df(
            spark,
            rows,
            "label int, variable string, level_name string, parameter string, value double",
        )


def naive_bayes(
    df: DataFrame,
    label: str,
    numeric_cols: Sequence[str],
    categorical_levels: Mapping[str, Sequence[Any]],
) -> NaiveBayes | None:
    """Fit a model for a 0/1 label in one aggregation. Return ``None`` if either class is missing.

    ``categorical_levels`` maps each categorical column to its levels.
    """
    agg_exprs = {"rows": "count(*)"}
    for name in numeric_cols:
        value_expr = ident(name)
        stddev_expr = (
            f"if(min({value_expr}) = max({value_expr}), 0D, stddev_samp({value_expr}))"
        )
        agg_exprs[f"normal {name}"] = f"array(double(avg({value_expr})), {stddev_expr})"
    for name, levels in categorical_levels.items():
        known_count_expr = f"count_if({is_in(ident(name), levels)})"
        prob_exprs = (
            f"try_divide(count_if({ident(name)} = {literal(level)}), {known_count_expr})"
            for level in levels
        )
        agg_exprs[f"shares {name}"] = f"array({', '.join(prob_exprs)})"
    labelled_df = non_finite_to_null(df).filter(f"{ident(label)} IN (0, 1)")
    class_rows = sorted(
        labelled_df.groupBy(ident(label)).agg(*aliased_columns(agg_exprs)).collect()
    )

    def build_class_stats(row: Row) -> ClassStats:
        return ClassStats(
            prior=row.rows / sum(class_row.rows for class_row in class_rows),
            normals={
                name: GaussianParams(*row[f"normal {name}"]) for name in numeric_cols
            },
            shares={
                name: dict(zip(levels, row[f"shares {name}"]))
                for name, levels in categorical_levels.items()
            },
        )

    return (
        NaiveBayes(*map(build_class_stats, class_rows))
        if len(class_rows) == 2
        else None
    )


def _normal_log_ratio(
    value_expr: str, negative: GaussianParams, positive: GaussianParams
) -> str:
    clipped = f"greatest(least({value_expr}, {literal(_MAX_MAGNITUDE)}), {literal(-_MAX_MAGNITUDE)})"
    z0, z1 = (
        f"(({clipped} - {literal(params.mean)}) / {literal(params.sd)})"
        for params in (negative, positive)
    )
    log_ratio = f"({z0} - {z1}) * ({z0} + {z1}) / 2 + {literal(math.log(negative.sd / positive.sd))}"
    return f"if({is_finite(value_expr)}, {log_ratio}, 0D)"
