"""Initial screening of large feature sets: model family comparison and feature selection."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions.sql import with_columns, ident, is_in, literal, aliased_columns
from tamiz.models.evaluation import compare_models
from tamiz.operators.joins import skew_aware_join
from tamiz.operators.reshape import union_with_labels
from tamiz.runtime import checkpoint, run_concurrently, scratch_tables

# A feature whose residual variance is below this fraction of its total is already explained by the selected features.
_RESIDUAL_VARIANCE_TOLERANCE = 1e-9


class SelectedFeature(NamedTuple):
    """A selected feature, its marginal correlation with the label, and its incremental R-squared."""

    feature: str
    correlation: float
    gain: float


def build_candidate_estimators(
    label: str, weight_col: str, seed: int
) -> dict[str, Estimator]:
    """Return one lightweight estimator per model family. Each expects a non-negative ``features`` vector column."""
    col_params = {"labelCol": label, "weightCol": weight_col}
    return {
        "ridge": LinearRegression(
            solver="l-bfgs", regParam=1e-3, maxIter=30, tol=1e-4, **col_params
        ),
        "logistic": LogisticRegression(
            regParam=1e-3, maxIter=30, tol=1e-4, **col_params
        ),
        "naive_bayes": NaiveBayes(**col_params),
        "decision_tree": DecisionTreeClassifier(maxDepth=6, seed=seed, **col_params),
        "random_forest": RandomForestClassifier(
            numTrees=30, maxDepth=6, seed=seed, **col_params
        ),
    }


def compare_families(
    learners: Mapping[str, Estimator], train: DataFrame, test: DataFrame, label: str
) -> DataFrame:
    """Fit the estimators concurrently on ``train`` and evaluate them on ``test`` with ``compare_models``."""

    def fit_and_score(estimator: Estimator) -> DataFrame:
        scored = estimator.fit(train).transform(test)
        score_col = (
            vector_to_array("probability")[1]
            if "probability" in scored.columns
            else F.col("prediction")
        )
        return scored.select(ident(label), score_col.alias("probability"))

    scored_by_model = run_concurrently(
        train.sparkSession,
        {
            name: partial(fit_and_score, estimator)
            for name, estimator in learners.items()
        },
    )
    return compare_models(
        checkpoint(
            with_columns(
                union_with_labels(scored_by_model, "model"),
                predicted="probability >= 0.5D",
            )
        ),
        label,
    )


def with_indicator_vectors(
    df: DataFrame,
    numeric_cols: Sequence[str],
    indicators_col: str,
    among: str,
    min_frequency: float = 0.002,
    n_hash_buckets: int = 16,
) -> DataFrame:
    """Add a sparse ``features`` vector built from ``numeric_cols`` and the indicator names in ``indicators_col``.

    An indicator gets its own vector index if it occurs in at least a ``min_frequency`` fraction of the rows matching
    ``among``. There are at most ``1 / min_frequency`` times as many of these as there are indicators in an average
    row. The rest are hashed into ``n_hash_buckets`` buckets.
    """
    filtered_df = df.filter(among)
    counts_df = (
        filtered_df.selectExpr(f"explode({ident(indicators_col)}) AS name")
        .groupBy("name")
        .count()
    )
    frequent_names = sorted(
        row.name
        for row in counts_df.filter(
            F.col("count") >= min_frequency * filtered_df.count()
        ).collect()
    )
    token_expr = f"if({is_in('name', frequent_names)}, '=' || name, string(pmod(xxhash64(name), {n_hash_buckets})))"
    vocabulary = [
        *(f"={name}" for name in frequent_names),
        *map(str, range(n_hash_buckets)),
    ]
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="_slots", outputCol="_indicators"
    )
    vectorized_df = vectorizer.transform(
        with_columns(
            df, _slots=f"transform({ident(indicators_col)}, name -> {token_expr})"
        )
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "_indicators"], outputCol="features"
    )
    return assembler.transform(vectorized_df).drop("_slots", "_indicators")


def forward_selection(
    train: DataFrame, label: str, values_col: str, k: int
) -> Sequence[SelectedFeature]:
    """Greedily select up to ``k`` features by the residual label variance they explain, breaking ties by name.

    ``values_col`` is a map from feature name to value; missing entries count as 0. Unlike ranking by marginal
    correlation, this skips features that are redundant with earlier selections. Each step needs only each feature's
    covariance with the last one selected, which takes one sparse aggregation, so it scales to any number of features.
    """
    n_rows, label_variance = train.selectExpr(
        "count(*)", f"var_pop({ident(label)})"
    ).first()
    if not label_variance:
        return []

    def compute_mean_products(
        factor_expr: str, output_col: str, **extra_aggs: str
    ) -> DataFrame:
        exploded_df = train.selectExpr(
            f"double({factor_expr}) AS factor",
            f"explode({ident(values_col)}) AS (feature, value)",
        )
        return exploded_df.groupBy("feature").agg(
            *aliased_columns(
                {output_col: f"coalesce(sum(value * factor), 0) / {n_rows}"},
                **extra_aggs,
            )
        )

    label_mean = literal(train.selectExpr(f"avg({ident(label)})").first()[0])
    moments = {
        "mean": f"sum(value) / {n_rows}",
        "square": f"sum(value * value) / {n_rows}",
    }
    candidates_df = compute_mean_products(
        ident(label), "product", **moments
    ).selectExpr(
        "feature",
        "mean",
        "square - mean * mean AS variance",
        f"product - mean * {label_mean} AS covariance",
        "variance AS variance_left",
        "covariance AS covariance_left",
    )
    selected: list[SelectedFeature] = []
    with scratch_tables(train.sparkSession) as materialize:
        while len(selected) < k:
            candidates_df = materialize(
                candidates_df.filter(
                    f"variance_left > {_RESIDUAL_VARIANCE_TOLERANCE} * (variance + {_RESIDUAL_VARIANCE_TOLERANCE} * mean * mean)"
                )
            )
            gains_df = with_columns(
                candidates_df,
                gain=f"covariance_left * covariance_left / variance_left / {literal(label_variance)}",
            )
            best = (
                gains_df.filter("gain > 0")
                .orderBy(F.round("gain", 12).desc(), "feature")
                .first()
            )
            if best is None:
                break
            # Compute each feature's loading on the component of the new feature orthogonal to earlier selections.
            projection_terms = "".join(
                f" - loading_{i} * {literal(best[f'loading_{i}'])}"
                for i in range(len(selected))
            )
            loading_col, residual_sd = (
                f"loading_{len(selected)}",
                best.variance_left**0.5,
            )
            products_df = compute_mean_products(
                f"{ident(values_col)}[{literal(best.feature)}]", "product"
            )
            covariance_expr = f"product - mean * {literal(best.mean)}{projection_terms}"
            candidates_df = with_columns(
                skew_aware_join(candidates_df, products_df, ["feature"]),
                {loading_col: f"({covariance_expr}) / {literal(residual_sd)}"},
            )
            candidates_df = with_columns(
                candidates_df.drop("product"),
                variance_left=f"variance_left - {loading_col} * {loading_col}",
                covariance_left=f"covariance_left - {loading_col} * {literal(best.covariance_left / residual_sd)}",
            )
            selected.append(
                SelectedFeature(
                    best.feature,
                    best.covariance / (best.variance * label_variance) ** 0.5,
                    best.gain,
                )
            )
    return selected
