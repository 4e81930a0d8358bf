"""Class-balanced gradient-boosted trees on MLlib, with cross-validated hyperparameter tuning.

Boosting makes hundreds of passes over the data, so rows are first deduplicated and weighted by their counts.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from tamiz.functions.sql import with_columns, ident, quote_identifiers
from tamiz.models.evaluation import classification_metrics
from tamiz.models.patterns import COUNT_COL, deduplicate_with_counts
from tamiz.models.split import with_balanced_weights
from tamiz.runtime import checkpoint, run_concurrently

# Each tree level launches two tasks per partition, and each tree caches two blocks per partition. For smaller
# partitions, that overhead exceeds the cost of scanning the rows.
_ROWS_PER_TASK = 100_000

# A fit spends most of its time waiting between short jobs, so saturating the cores takes more fits than cores.
_MAX_CONCURRENT_FITS = 20


class BoostingParams(NamedTuple):
    """Hyperparameters for gradient-boosted trees."""

    learning_rate: float
    n_trees: int
    max_leaves: int

    @property
    def max_depth(self) -> int:
        """The maximum depth at which a full tree stays within ``max_leaves``. MLlib limits depth, not leaf count."""
        return self.max_leaves.bit_length() - 1


@dataclass(frozen=True)
class BoostedClassifier:
    """A fitted GBT model and its feature vectorization pipeline."""

    vectorizer: PipelineModel
    trees: GBTClassificationModel

    def score(self, df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``probability`` (of label 1) and ``predicted`` (true if the probability is at least ``threshold``)."""
        scored = self.trees.transform(self.vectorizer.transform(df))
        scored = scored.select(
            *quote_identifiers(df.columns),
            vector_to_array("_probabilities")[1].alias("probability"),
        )
        return with_columns(scored, predicted=f"probability >= {threshold}D")

    def first_trees(self, n_trees: int) -> "BoostedClassifier":
        """Return the model truncated to its first ``n_trees`` trees, equivalent to a fit with that many iterations."""
        java_model = self.trees._java_obj
        args = (
            java_model.uid(),
            java_model.trees()[:n_trees],
            java_model.treeWeights()[:n_trees],
        )
        truncated = self.trees._new_java_obj(
            "org.apache.spark.ml.classification.GBTClassificationModel", *args
        )
        return BoostedClassifier(
            self.vectorizer, self.trees._copyValues(GBTClassificationModel(truncated))
        )

    def save(self, path: str) -> None:
        """Save the model in MLlib format. ``path`` must not already exist."""
        PipelineModel([self.vectorizer, self.trees]).save(path)

    @classmethod
    def load(cls, path: str) -> "BoostedClassifier":
        """Load a saved model."""
        return cls(*PipelineModel.load(path).stages)


class GridSearchResult(NamedTuple):
    """Mean recall per parameter set, the best parameters, and the model refitted on all training rows, if any."""

    recalls: dict[BoostingParams, float | None]
    best: BoostingParams
    model: BoostedClassifier | None


class _TrainingSet(NamedTuple):
    """Deduplicated, weighted and vectorized rows, checkpointed for reuse across fits."""

    vectorizer: PipelineModel
    rows: DataFrame
    label: str

    def fit(self, params: BoostingParams, seed: int) -> BoostedClassifier:
        estimator = GBTClassifier(
            featuresCol="_features",
            labelCol=self.label,
            weightCol="_weight",
            predictionCol="_class",
            maxIter=params.n_trees,
            stepSize=params.learning_rate,
            maxDepth=params.max_depth,
            seed=seed,
        )
        estimator.setProbabilityCol("_probabilities").setRawPredictionCol("_margins")
        return BoostedClassifier(self.vectorizer, estimator.fit(self.rows))


def fit_boosted_classifier(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    params: BoostingParams,
    seed: int,
) -> BoostedClassifier:
    """Fit gradient-boosted trees to the rows with a 0/1 label, using balanced class weights."""
    training_set = _build_training_set(df, label, features)
    if training_set is None:
        raise ValueError(f"No row has a value for {label}")
    return training_set.fit(params, seed)


def _build_training_set(
    df: DataFrame, label: str, features: Sequence[str]
) -> _TrainingSet | None:
    cols = [label, *features]
    deduped_df = deduplicate_with_counts(df.filter(f"{ident(label)} IS NOT NULL"), cols)
    n_rows = deduped_df.count()
    if not n_rows:
        return None
    # Deterministic partitioning and sorting fix the summation order, so ties between splits resolve reproducibly.
    partitioned_df = deduped_df.repartition(
        math.ceil(n_rows / _ROWS_PER_TASK), *quote_identifiers(cols)
    ).sortWithinPartitions(*quote_identifiers(cols))
    weighted_df = with_columns(
        with_balanced_weights(partitioned_df, label, "_weight"),
        _weight=f"_weight * {COUNT_COL}",
    )
    # MLlib picks split thresholds for continuous features from a sample, where one heavily weighted row can mask a
    # feature's zeros. Features indexed as categorical need no thresholds.
    assembler = VectorAssembler(inputCols=list(features), outputCol="_numbers")
    indexer = VectorIndexer(
        inputCol="_numbers", outputCol="_features", handleInvalid="keep"
    )
    vectorizer = Pipeline(stages=[assembler, indexer]).fit(deduped_df)
    # Prune unused columns, since the metadata of every checkpointed column is serialized with each training task.
    train_df = vectorizer.transform(weighted_df).select(
        ident(label), "_weight", "_features"
    )
    return _TrainingSet(vectorizer, checkpoint(train_df), label)


def grid_search_cv(
    train: DataFrame,
    label: str,
    features: Sequence[str],
    grid: Sequence[BoostingParams],
    folds: int,
    seed: int,
) -> GridSearchResult:
    """Select the parameters with the highest mean recall across folds and refit. Ties go to the earliest in ``grid``.

    ``train`` must have a ``fold`` column with values from 1 to ``folds``. Each fold is prepared once for the whole
    grid. Parameter sets that differ only in ``n_trees`` share one fit per fold, and fits run concurrently.
    """
    deduped_df = deduplicate_with_counts(train, [label, *features, "fold"])
    param_groups: dict[BoostingParams, list[BoostingParams]] = {}
    for params in grid:
        param_groups.setdefault(params._replace(n_trees=0), []).append(params)

    def get_holdout_positives(fold: int) -> DataFrame:
        return deduped_df.filter(f"fold = {fold} AND {ident(label)} = 1")

    def prepare_fold(fold: int) -> _TrainingSet | None:
        return (
            None
            if get_holdout_positives(fold).isEmpty()
            else _build_training_set(
                deduped_df.filter(f"fold != {fold}"), label, features
            )
        )

    fold_builders = {fold: partial(prepare_fold, fold) for fold in range(1, folds + 1)}
    refit_builder = partial(_build_training_set, deduped_df, label, features)
    training_sets = run_concurrently(
        train.sparkSession, {**fold_builders, "all": refit_builder}
    )

    def compute_fold_recalls(
        param_group: Sequence[BoostingParams], fold: int
    ) -> dict[BoostingParams, float]:
        largest_model = training_sets[fold].fit(max(param_group), seed)
        predictions = {
            params: largest_model.first_trees(params.n_trees).score(
                get_holdout_positives(fold)
            )
            for params in param_group
        }
        return {
            params: classification_metrics(scored_df, label, "predicted")
            .first()
            .sensitivity
            for params, scored_df in predictions.items()
        }

    trials = {
        (base_params, fold): partial(compute_fold_recalls, param_group, fold)
        for base_params, param_group in param_groups.items()
        for fold in fold_builders
        if training_sets[fold]
    }
    results = run_concurrently(
        train.sparkSession, trials, threads=_MAX_CONCURRENT_FITS
    ).values()
    fold_recalls = {
        params: [result[params] for result in results if params in result]
        for params in grid
    }
    mean_recalls = {
        params: fmean(values) if values else None
        for params, values in fold_recalls.items()
    }
    best = max(grid, key=lambda params: mean_recalls[params] or 0.0)
    return GridSearchResult(
        mean_recalls,
        best,
        training_sets["all"] and training_sets["all"].fit(best, seed),
    )
