"""End-to-end myopia study, from raw exams to a comparison of two classifiers on a holdout set."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions.sql import aliased_columns
from tamiz.models.diagnostics import influential_rows, variance_inflation
from tamiz.models.evaluation import compare_models, roc_curve, score
from tamiz.models.logistic import compare_deviance, odds_ratios
from tamiz.operators.correlation import pair_summary
from tamiz.operators.distributions import (
    boxplot_stats,
    histogram_density,
    kernel_density,
)
from tamiz.operators.profiling import describe_numeric, duplicate_count, null_counts
from tamiz.operators.segments import crosstab_percent
from tamiz.operators.selection import drop_columns
from tamiz.plans.myopia.exams import (
    MEASURES,
    TARGET,
    fit_bayes,
    read_usable_exams,
    split_exams,
    get_usable_exams,
)
from tamiz.plans.myopia.regression import calibration, fit_three_models
from tamiz.plans.tables import EYE_EXAMS
from tamiz.runtime import checkpoint, run_concurrently
from tamiz.sources.outputs import JobOutput, Report
from tamiz.sources.paths import CandidatePaths

GROUPS = {"all": "TRUE", "Si": "mio = 'Si'", "No": "mio = 'No'"}


def myopia_model_study(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Profile the exams, fit and diagnose the models on a 70% training split, and evaluate two classifiers on the rest.

    Writes all study reports and returns the model comparison, one row per classifier.
    """
    output = JobOutput(spark, "myopia_model_study", output_dir)
    raw_df = EYE_EXAMS.read(spark, data_dir)
    tasks = {
        "description": lambda: output.write_all(_build_descriptive_reports(raw_df)),
        "models": lambda: output.write_all(
            _build_model_reports(checkpoint(split_exams(get_usable_exams(raw_df))))
        ),
    }
    return run_concurrently(spark, tasks)["models"]["comparison"]


def myopia_pair_correlations(
    spark: SparkSession, data_dir: CandidatePaths
) -> DataFrame:
    """Compute pairwise correlations between the measures, overall and by myopia status."""
    return pair_summary(EYE_EXAMS.read(spark, data_dir), MEASURES, GROUPS)


def myopia_by_mother(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Return the percentage of myopic and non-myopic children by maternal myopia status."""
    return _crosstab_by_maternal_myopia(EYE_EXAMS.read(spark, data_dir))


def myopia_boxplots(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Return boxplot statistics for each measure by myopia status."""
    return boxplot_stats(read_usable_exams(spark, data_dir), MEASURES, ["mio"])


def myopia_density_histograms(
    spark: SparkSession, data_dir: CandidatePaths
) -> DataFrame:
    """Return a 30-bin density histogram for each measure."""
    return histogram_density(read_usable_exams(spark, data_dir), MEASURES, bins=30)


def myopia_kernel_density(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Return a kernel density estimate for each measure."""
    return kernel_density(read_usable_exams(spark, data_dir), MEASURES)


def myopia_class_density(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Return a kernel density estimate per measure and myopia status, to show which measures separate the classes."""
    labeled_df = EYE_EXAMS.read(spark, data_dir).filter("mio IN ('Si', 'No')")
    return kernel_density(labeled_df, MEASURES, ["mio"], each_alone=True)


def _crosstab_by_maternal_myopia(raw: DataFrame) -> DataFrame:
    return crosstab_percent(
        raw.filter("mio IN ('Si', 'No') AND ma IN ('Si', 'No')"), ["ma"], "mio"
    )


def _build_descriptive_reports(raw: DataFrame) -> dict[str, Report]:
    return {
        "repeated_rows": partial(duplicate_count, drop_columns(raw, ["row_no"])),
        "missing_values": partial(null_counts, raw),
        "summaries": partial(describe_numeric, raw, MEASURES),
        "correlations": partial(pair_summary, raw, MEASURES, GROUPS),
        "myopia_by_mother": partial(_crosstab_by_maternal_myopia, raw),
    }


def _build_model_reports(split_df: DataFrame) -> dict[str, Report]:
    spark = split_df.sparkSession
    train_df = split_df.filter("split_name = 'train'")
    test_df = split_df.filter("split_name = 'test'")
    fits, bayes_model, n_train = run_concurrently(
        spark,
        {
            "fits": partial(fit_three_models, train_df),
            "bayes": partial(fit_bayes, train_df),
            "size": train_df.count,
        },
    ).values()
    chosen_fit = fits.get("chosen")
    classifiers = {"logistic": chosen_fit, "naive_bayes": bayes_model}
    scored_df = score(
        test_df,
        {name: model.probability() for name, model in classifiers.items() if model},
    )
    reports = {
        "comparison": partial(_build_model_comparison, scored_df, n_train),
        "roc_curves": partial(roc_curve, scored_df, TARGET, "probability", ["model"]),
        "split_sizes": split_df.groupBy("split_name", "mio").agg(
            *aliased_columns(n_rows="count(*)")
        ),
        "coefficients": partial(odds_ratios, spark, fits),
        "deviances": partial(compare_deviance, spark, fits),
        "variance_inflation": partial(variance_inflation, spark, fits),
    }
    if chosen_fit:
        reports["calibration"] = partial(calibration, train_df, chosen_fit)
        reports["influential_rows"] = partial(
            influential_rows, train_df, chosen_fit, "row_no"
        )
    return reports


def _build_model_comparison(scored: DataFrame, n_train: int) -> DataFrame:
    sample_size_cols = aliased_columns(
        n_train=f"{n_train}L", n_test="tp + fp + fn + tn", n_test_positive="tp + fn"
    )
    metric_cols = [
        "tp",
        "fp",
        "fn",
        "tn",
        "sensitivity",
        "specificity",
        "accuracy",
        "kappa",
        "auc",
    ]
    return compare_models(scored, TARGET).select(
        "model", *sample_size_cols, *metric_cols
    )
