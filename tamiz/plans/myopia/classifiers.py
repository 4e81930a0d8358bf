"""Evaluate logistic regression, naive Bayes and individual features for myopia screening in children."""

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions.sql import with_columns, aliased_columns
from tamiz.models.evaluation import (
    METRICS,
    approx_auc,
    classification_metrics,
    roc_curve,
    score,
    with_significance,
)
from tamiz.operators.reshape import finite_values, fill_missing_groups, to_long
from tamiz.operators.selection import select_columns
from tamiz.plans.myopia.exams import (
    MEASURES,
    TARGET,
    encode_exams,
    fit_bayes,
    fit_classifiers,
    read_usable_exams,
    split_exams,
    get_usable_exams,
)
from tamiz.plans.tables import EYE_EXAMS
from tamiz.runtime import create_small_df
from tamiz.sources.outputs import JobOutput
from tamiz.sources.paths import CandidatePaths

_PRIMARY_METRICS = ("tp", "fp", "fn", "tn", "accuracy", "accuracy_low", "accuracy_high")
_REPORT_METRICS = (
    *_PRIMARY_METRICS,
    *(name for name in METRICS if name not in _PRIMARY_METRICS),
    "mcnemar_p",
)


def myopia_naive_bayes(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Fit naive Bayes on the usable exams, write its parameters, and score all exams, including incomplete ones."""
    raw_df = EYE_EXAMS.read(spark, data_dir)
    model = fit_bayes(get_usable_exams(raw_df))
    if model is None:
        return create_small_df(
            spark, [], "row_no bigint, mio string, probability double, predicted string"
        )
    JobOutput(spark, "myopia_naive_bayes", output_dir).write(
        "parameters", model.to_table(spark)
    )
    scored_df = encode_exams(raw_df).selectExpr(
        "row_no", "mio", f"{model.probability()} AS probability"
    )
    return with_columns(scored_df, predicted=_yes_no_label_expr("probability > 0.5D"))


def myopia_holdout_scores(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Fit both classifiers on the training set of a stratified 70/30 split and score every row."""
    split_df = split_exams(read_usable_exams(spark, data_dir))
    probability_exprs = fit_classifiers(split_df.filter("split_name = 'train'"))
    scored_df = split_df.selectExpr(
        "row_no",
        "mio",
        "split_name",
        f"double({probability_exprs.get('logistic', 'NULL')}) AS p_logistic",
        f"double({probability_exprs.get('naive_bayes', 'NULL')}) AS p_bayes",
    )
    return with_columns(
        scored_df,
        pred_logistic=_yes_no_label_expr("p_logistic >= 0.5D"),
        pred_bayes=_yes_no_label_expr("p_bayes > 0.5D"),
    )


def myopia_confusion_report(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Return the confusion matrix and all classification metrics for both classifiers on their training data."""
    metrics_df = with_significance(
        classification_metrics(
            _fit_and_score(spark, data_dir), TARGET, "predicted", ["model"]
        )
    )
    return select_columns(metrics_df, ["model", *_REPORT_METRICS])


def myopia_holdout_report(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Return holdout metrics for both classifiers, with a significance test against the majority-class baseline."""
    scored_df = myopia_holdout_scores(spark, data_dir)
    label_exprs = {
        TARGET: "int(mio = 'Si')",
        "logistic": "pred_logistic = 'Si'",
        "naive_bayes": "pred_bayes = 'Si'",
    }
    test_df = scored_df.filter("split_name = 'test'").select(
        *aliased_columns(label_exprs)
    )
    predictions_df = to_long(
        test_df, [TARGET], ["logistic", "naive_bayes"], "model", "predicted"
    ).dropna()
    metrics_df = with_significance(
        classification_metrics(predictions_df, TARGET, "predicted", ["model"])
    )
    n_train = scored_df.filter("split_name = 'train'").count()
    sample_size_cols = aliased_columns(
        n_train=f"{n_train}L", n_test="tp + fp + fn + tn", n_test_positive="tp + fn"
    )
    return metrics_df.select("model", *sample_size_cols, *_REPORT_METRICS, "accuracy_p")


def myopia_roc_curves(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Return the ROC curve and AUC of both classifiers, using every distinct probability as a threshold."""
    return roc_curve(
        _fit_and_score(spark, data_dir), TARGET, "probability", ["model"], key="row_no"
    )


def myopia_auc_approx(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Estimate each measure's univariate ROC AUC for predicting myopia, to within 0.002."""
    values_df = finite_values(
        encode_exams(EYE_EXAMS.read(spark, data_dir)), MEASURES, [TARGET]
    )
    auc_df = approx_auc(
        values_df, TARGET, "value", ["variable"], error=0.002
    ).withColumnRenamed("auc", "approx_auc")
    return fill_missing_groups(
        auc_df, "variable", MEASURES, ["n_positive", "n_negative"]
    )


def _fit_and_score(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    usable_df = read_usable_exams(spark, data_dir)
    return score(usable_df, fit_classifiers(usable_df))


def _yes_no_label_expr(condition: str) -> str:
    return f"CASE {condition} WHEN TRUE THEN 'Si' WHEN FALSE THEN 'No' END"
