"""Quality classifier trained without negative examples, using positive-unlabelled (PU) learning (Kiryo et al., 2017).

The corpus is a mixture of positive (good) and negative (bad) documents, and the trusted documents are a sample of the
positives. The loss on negatives is therefore estimated as the corpus loss minus the trusted loss weighted by the class
prior. Overfitting drives this estimate negative, so it is clipped at zero.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.llm.batches import logistic, apply_text_udf
from tamiz.llm.quality_features import FEATURES, compute_features
from tamiz.llm.text_statistics import WORD_PATTERN
from tamiz.operators.joins import skew_aware_join
from tamiz.runtime import checkpoint, pickle_module_by_value

pickle_module_by_value(__name__)

_N_WEIGHTS = len(FEATURES) + 1
_SCORE_BINS = 500

# Training stops when a step's predicted risk reduction falls below this value.
_TOLERANCE = 1e-5


class Risk(NamedTuple):
    """The value, gradient and Hessian of a risk function at given weights."""

    value: float
    gradient: np.ndarray
    curvature: np.ndarray


class ClassPrior(NamedTuple):
    """The estimated fraction of positive documents (``share``) and its margin of error."""

    share: float
    margin: float = 0.0

    @property
    def cautious(self) -> float:
        """Conservative training prior: overestimates accept bad documents, underestimates only lower good scores."""
        return max(self.share - self.margin, self.share / 2)


_DEFAULT_PRIOR = ClassPrior(0.5)


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression ``weights`` (intercept first) and the class prior used to fit them."""

    weights: np.ndarray
    prior: ClassPrior

    def score(self) -> Column:
        """Return the positive-class probability for rows from ``extract_features``, or 0 for texts with no words."""
        intercept, *coefficients = self.weights.tolist()
        logit = sum(
            (
                F.col("features")[i] * coefficient
                for i, coefficient in enumerate(coefficients)
            ),
            F.lit(intercept),
        )
        return F.coalesce(1 / (1 + F.exp(-logit)), F.lit(0.0))


def extract_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``features`` computed over the full text. Features are null for texts with no words."""
    features = apply_text_udf(
        lambda texts: pa.array(list(compute_features(texts)), pa.list_(pa.float64())),
        "array<double>",
    )
    return docs.select(
        F.col("doc_id").cast("bigint"),
        F.when(F.col("text").rlike(WORD_PATTERN), features).alias("features"),
    )


def score_quality(docs: DataFrame, trusted_ids: DataFrame, **options: Any) -> DataFrame:
    """Train on ``trusted_ids`` as positives against the full corpus; return ``doc_id`` and ``score`` for every row.

    Texts are read once, without truncation. Null or blank texts score 0 and are excluded from training. Identical texts
    get the same score, and every duplicate counts in the unlabelled set. Rows with a null id are never trusted. With no
    trusted documents, every non-blank text scores 0.5. Other columns are ignored, and empty input returns no rows.
    """
    labels = trusted_ids.selectExpr("doc_id", "true AS trusted").distinct()
    rows = checkpoint(
        skew_aware_join(extract_features(docs), labels, ["doc_id"]).fillna(
            {"trusted": False}
        )
    )
    return rows.select("doc_id", fit_quality(rows, **options).score().alias("score"))


def fit_quality(
    rows: DataFrame, prior: ClassPrior | None = None, ridge: float = 3e-5
) -> QualityModel:
    """Minimise the non-negative PU risk over materialized ``rows`` with ``features`` and ``trusted`` columns.

    If ``prior`` is not given, it is estimated on a holdout half of the rows, scored by an initial model fitted to the
    other half. It defaults to 0.5 if there are too few trusted rows for that split.
    """
    rows = rows.filter("features IS NOT NULL").select("features", "trusted")
    weights = np.zeros(_N_WEIGHTS)
    is_train = F.xxhash64("features") > 0
    trusted_counts = (
        rows.filter("trusted")
        .select(F.count_if(is_train), F.count_if(~is_train))
        .first()
    )
    if not any(trusted_counts):
        return QualityModel(weights, _DEFAULT_PRIOR)
    if prior is None and all(trusted_counts):
        weights = _minimize_risk(
            rows.filter(is_train), weights, _DEFAULT_PRIOR.share, ridge
        )
        prior = estimate_prior(
            rows.filter(~is_train).withColumn(
                "score", QualityModel(weights, _DEFAULT_PRIOR).score()
            )
        )
    prior = prior or _DEFAULT_PRIOR
    return QualityModel(_minimize_risk(rows, weights, prior.cautious, ridge), prior)


def estimate_prior(scored: DataFrame, confidence: float = 0.9) -> ClassPrior:
    """Estimate the class prior from ``score`` and ``trusted`` using Best Bin Estimation (Garg et al., 2021).

    Above a score that no negative reaches, the fraction of all documents equals the prior times the fraction of trusted
    ones. Lower thresholds overestimate the prior and higher ones are noisy, so the threshold with the lowest upper
    confidence bound is used.
    """
    bins = scored.groupBy(F.floor(F.col("score") * _SCORE_BINS).alias("bin")).agg(
        F.count("*"), F.count_if("trusted")
    )
    tail_counts = np.cumsum(
        [row[1:] for row in sorted(bins.collect(), reverse=True)], axis=0
    )
    corpus_frac, trusted_frac = (tail_counts[tail_counts[:, 1] > 0] / tail_counts[-1]).T
    margin = sum(
        math.sqrt(math.log(4 / (1 - confidence)) / (2 * n)) for n in tail_counts[-1]
    )
    best_bin = np.argmin((corpus_frac + margin) / trusted_frac)
    return ClassPrior(
        min(float(corpus_frac[best_bin] / trusted_frac[best_bin]), 1.0),
        float(margin / trusted_frac[best_bin]),
    )


def compute_risks(
    rows: DataFrame, weights: np.ndarray, prior: float, ridge: float
) -> tuple[Risk, Risk]:
    """Return the logistic risk without and with the estimated loss on negatives; the larger is the non-negative risk.

    Each task computes partial sums that Spark aggregates, so the data collected depends only on the number of weights.
    """
    partial_sums = rows.mapInArrow(
        partial(_sum_losses, weights=weights), "place long, amount double"
    )
    sums = np.array(
        [
            amount
            for _, amount in sorted(
                partial_sums.groupBy("place").sum("amount").collect()
            )
        ]
    )
    positive_loss, positive_as_negative_loss, unlabelled_loss = (
        term[1:] / term[0] for term in sums.reshape(3, -1)
    )

    def add_l2_penalty(mean_loss: np.ndarray) -> Risk:
        value, gradient, hessian = np.split(mean_loss, [1, 1 + _N_WEIGHTS])
        hessian = hessian.reshape(_N_WEIGHTS, -1) + ridge * np.eye(_N_WEIGHTS)
        return Risk(
            value[0] + ridge / 2 * weights @ weights,
            gradient + ridge * weights,
            hessian,
        )

    return add_l2_penalty(prior * positive_loss), add_l2_penalty(
        prior * positive_loss + unlabelled_loss - prior * positive_as_negative_loss
    )


def _minimize_risk(
    rows: DataFrame, weights: np.ndarray, prior: float, ridge: float
) -> np.ndarray:
    """Minimise the maximum of the two convex risks using Newton's method with backtracking line search."""
    risks, step_size = compute_risks(rows, weights, prior, ridge), 1.0
    while True:
        objective = max(risk.value for risk in risks)
        predicted_objective, step = _newton_step(*risks)
        if step_size * (objective - predicted_objective) < _TOLERANCE:
            return weights
        trial_risks = compute_risks(rows, weights + step_size * step, prior, ridge)
        if max(risk.value for risk in trial_risks) < objective:
            weights, risks, step_size = (
                weights + step_size * step,
                trial_risks,
                min(2 * step_size, 1.0),
            )
        else:
            step_size /= 2


def _newton_step(clipped: Risk, unbiased: Risk) -> tuple[float, np.ndarray]:
    """Minimise the maximum of the two risks' quadratic approximations; return the minimum and the step to it.

    The step minimises a convex combination of the two, found by bisecting towards the larger predicted risk.
    """
    low, high = 0.0, 1.0
    for _ in range(50):
        alpha = (low + high) / 2
        _, gradient, hessian = (
            (1 - alpha) * a + alpha * b for a, b in zip(clipped, unbiased)
        )
        step = -np.linalg.solve(hessian, gradient)
        predicted = [
            risk.value + (risk.gradient + risk.curvature @ step / 2) @ step
            for risk in (clipped, unbiased)
        ]
        low, high = (low, alpha) if predicted[0] > predicted[1] else (alpha, high)
    return max(predicted), step


def _sum_losses(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((3, 2 + _N_WEIGHTS + _N_WEIGHTS**2))
    for batch in batches:
        features = (
            batch["features"].flatten().to_numpy().reshape(len(batch), len(FEATURES))
        )
        x_all = np.column_stack([np.ones(len(batch)), features])
        x_trusted = x_all[batch["trusted"].to_numpy(zero_copy_only=False)]
        for total, x_signed in zip(sums, (-x_trusted, x_trusted, x_all)):
            logits = x_signed @ weights
            error_probs = logistic(logits)
            hessian = (x_signed.T * (error_probs * (1 - error_probs))) @ x_signed
            total += np.concatenate(
                [
                    [len(x_signed), np.logaddexp(0, logits).sum()],
                    error_probs @ x_signed,
                    hessian.ravel(),
                ]
            )
    yield pa.record_batch({"place": np.arange(sums.size), "amount": sums.ravel()})
