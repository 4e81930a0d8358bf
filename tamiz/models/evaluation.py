"""Binary classifier evaluation. Labels are 0/1 columns, predictions are boolean, and ``by`` groups rows by model."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from tamiz.functions.numbers import is_finite
from tamiz.functions.sql import (
    array_literal,
    with_columns,
    ident,
    quote_identifiers,
    literal,
    aliased_columns,
)
from tamiz.functions.tails import (
    beta_cdf,
    chi_square_sf,
    clopper_pearson,
    format_p_value,
)
from tamiz.models.patterns import row_weight
from tamiz.operators.joins import skew_aware_join, lookup
from tamiz.operators.ordering import with_running_totals
from tamiz.runtime import collect_bounded, create_small_df

MAX_MODELS = 10_000

_TOTAL_EXPR = "(tp + fp + fn + tn)"
METRICS = {
    "accuracy": f"try_divide(tp + tn, {_TOTAL_EXPR})",
    "no_information_rate": f"try_divide(greatest(tp + fn, fp + tn), {_TOTAL_EXPR})",
    "kappa": "try_divide(2D * tp * tn - 2D * fp * fn, 1D * (tp + fp) * (fp + tn) + 1D * (tp + fn) * (fn + tn))",
    "sensitivity": "try_divide(tp, tp + fn)",
    "specificity": "try_divide(tn, fp + tn)",
    "balanced_accuracy": "(try_divide(tp, tp + fn) + try_divide(tn, fp + tn)) / 2",
    "ppv": "try_divide(tp, tp + fp)",
    "npv": "try_divide(tn, fn + tn)",
    "f1": "try_divide(2 * tp, 2 * tp + fp + fn)",
    "prevalence": f"try_divide(tp + fn, {_TOTAL_EXPR})",
    "detection_rate": f"try_divide(tp, {_TOTAL_EXPR})",
    "detection_prevalence": f"try_divide(tp + fp, {_TOTAL_EXPR})",
}

# Concordant pairs count twice and ties once. Decimal sums are exact at any scale, so equal AUCs compare equal.
_AUC_EXPR = (
    "try_divide(double(sum(CAST(positives AS decimal(19, 0)) * (2 * negatives_before + negatives))),"
    " 2D * sum(positives) * sum(negatives))"
)


def score(
    df: DataFrame, probabilities: Mapping[str, str], threshold: float = 0.5
) -> DataFrame:
    """Explode each row per ``model``, adding ``probability`` (from its SQL expression) and a boolean ``predicted``."""
    model_structs = ", ".join(
        f"struct({literal(name)}, {probability})"
        for name, probability in probabilities.items()
    )
    scored = df.selectExpr(
        "*",
        f"inline(CAST(array({model_structs}) AS array<struct<model: string, probability: double>>))",
    )
    return with_columns(scored, predicted=f"probability >= {literal(threshold)}")


def confusion_matrix(
    scored: DataFrame, label: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn``. Deduplicated rows are weighted by their original row count."""
    weight = row_weight(scored)
    label_expr = ident(label)
    predicted_expr = ident(predicted)
    cells = {
        "tp": (1, predicted_expr),
        "fp": (0, predicted_expr),
        "fn": (1, f"NOT {predicted_expr}"),
        "tn": (0, f"NOT {predicted_expr}"),
    }
    agg_exprs = {
        name: f"coalesce(sum({weight}) FILTER (WHERE {label_expr} = {value} AND {condition}), 0)"
        for name, (value, condition) in cells.items()
    }
    return scored.groupBy(*quote_identifiers(by)).agg(*aliased_columns(agg_exprs))


def classification_metrics(
    scored: DataFrame, label: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the confusion matrix with all ``METRICS``. Metrics with a zero denominator are null."""
    return with_columns(confusion_matrix(scored, label, predicted, by), METRICS)


def with_significance(confusion_df: DataFrame) -> DataFrame:
    """Add the exact 95% CI for accuracy, a test of accuracy against the no-information rate, and McNemar's test."""

    def compute_significance(row: Row) -> tuple[float | None, ...]:
        n_correct = row.tp + row.tn
        n_errors = row.fp + row.fn
        if not n_correct + n_errors:
            return None, None, None, None
        no_information_rate = max(row.tp + row.fn, row.fp + row.tn) / (
            n_correct + n_errors
        )
        accuracy_p = (
            format_p_value(beta_cdf(no_information_rate, n_correct, n_errors + 1))
            if n_correct
            else 1.0
        )
        mcnemar_p = (
            format_p_value(
                chi_square_sf(max(abs(row.fp - row.fn) - 1, 0) ** 2 / n_errors, 1)
            )
            if n_errors
            else None
        )
        return *clopper_pearson(n_correct, n_correct + n_errors), accuracy_p, mcnemar_p

    significance_schema = StructType.fromDDL(
        "accuracy_low double, accuracy_high double, accuracy_p double, mcnemar_p double"
    )
    rows = [
        (*row, *compute_significance(row))
        for row in collect_bounded(confusion_df, MAX_MODELS, "confusion matrices")
    ]
    return create_small_df(
        confusion_df.sparkSession,
        rows,
        StructType([*confusion_df.schema, *significance_schema]),
    )


def auc(scored: DataFrame, label: str, prob: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact ROC AUC: the probability that a positive row ranks above a negative one, counting ties as half."""
    counts_df = _count_classes_by_score(scored, label, prob, by)
    return counts_df.groupBy(*quote_identifiers(by)).agg(
        *aliased_columns(
            n_positive="sum(positives)", n_negative="sum(negatives)", auc=_AUC_EXPR
        )
    )


def roc_curve(
    scored: DataFrame, label: str, prob: str, by: Sequence[str], key: str | None = None
) -> DataFrame:
    """Return sensitivity and specificity at each distinct score threshold, along with the AUC.

    If ``key`` is given, each point is identified by the minimum key among the rows with that score.
    """
    counts_df = _count_classes_by_score(
        scored, label, prob, by, {key: f"min({ident(key)})"} if key else {}
    )
    auc_df = counts_df.groupBy(*quote_identifiers(by)).agg(
        *aliased_columns(auc=_AUC_EXPR)
    )
    counts_with_auc_df = (
        lookup(counts_df, auc_df, by, nulls_match=True)
        if by
        else with_columns(counts_df, auc=literal(auc_df.first().auc))
    )
    return counts_with_auc_df.select(
        *quote_identifiers([*by, key] if key else by),
        *aliased_columns(
            threshold=ident(prob),
            sensitivity="try_divide(positives_total - positives_before, positives_total)",
            specificity="try_divide(negatives_before, negatives_total)",
            auc="double(auc)",
        ),
    )


def approx_auc(
    scored: DataFrame,
    label: str,
    prob: str,
    by: Sequence[str] = (),
    error: float = 0.002,
) -> DataFrame:
    """Estimate ``auc`` within ``error`` in one pass, without sorting the scores.

    Each class is summarised by k evenly spaced quantiles from a sketch with rank error 1 / 4k. The resulting CDF is
    within 3 / 4k of the class's empirical CDF everywhere, so the AUC error is at most 3 / 2k.
    """
    k = round(2 / error)
    midpoints = array_literal((index + 0.5) / k for index in range(k))
    quantiles_expr = f"percentile_approx(double({ident(prob)}), {midpoints}, {4 * k})"
    valid_df = scored.filter(f"{ident(label)} IN (0, 1) AND {is_finite(ident(prob))}")
    quantiles_df = valid_df.groupBy(*quote_identifiers([*by, label])).agg(
        *aliased_columns(_rows="count(*)", _quantiles=quantiles_expr)
    )
    class_size_exprs = {
        name: f"coalesce(max(_rows) FILTER (WHERE {ident(label)} = {value}), 0)"
        for name, value in (("n_positive", 1), ("n_negative", 0))
    }
    exploded_df = quantiles_df.selectExpr(
        *quote_identifiers([*by, label]), "_rows", "explode(_quantiles) AS _score"
    )
    counts_df = _count_classes_by_score(
        exploded_df, label, "_score", by, class_size_exprs
    )
    return counts_df.groupBy(*quote_identifiers(by)).agg(
        *aliased_columns(
            {name: f"max({name})" for name in class_size_exprs}, auc=_AUC_EXPR
        )
    )


def compare_models(scored: DataFrame, label: str) -> DataFrame:
    """Summarise the output of ``score`` as one row per model: confusion matrix, all ``METRICS`` and ``auc``."""
    metrics_df = classification_metrics(scored, label, "predicted", ["model"])
    return skew_aware_join(
        metrics_df,
        auc(scored, label, "probability", ["model"]).select("model", "auc"),
        ["model"],
    )


def _count_classes_by_score(
    scored: DataFrame,
    label: str,
    prob: str,
    by: Sequence[str],
    extra_aggs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count positives and negatives at each distinct score, with running totals over the lower scores."""
    valid_df = scored.filter(
        f"{ident(label)} IN (0, 1) AND {ident(prob)} IS NOT NULL AND NOT isnan({ident(prob)})"
    )
    counts_df = valid_df.groupBy(*quote_identifiers([*by, prob])).agg(
        *aliased_columns(
            extra_aggs,
            positives=f"count_if({ident(label)} = 1)",
            negatives=f"count_if({ident(label)} = 0)",
        )
    )
    return with_running_totals(counts_df, ["positives", "negatives"], [prob], by)
