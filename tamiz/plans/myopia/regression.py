"""Logistic models of myopia fitted to all usable exams, and their diagnostics.

A model without a unique finite fit produces no rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions.sql import with_columns
from tamiz.models.diagnostics import (
    hosmer_lemeshow,
    influence_measures,
    leverage_and_cooks,
    variance_inflation,
)
from tamiz.models.linear import INTERCEPT
from tamiz.models.logistic import (
    LogisticFit,
    compare_deviance,
    logistic_regressions,
    odds_ratios,
    step_table,
)
from tamiz.plans.myopia.exams import (
    MODEL_FEATURES,
    TARGET,
    eliminate_terms,
    fit_chosen_model,
    read_usable_exams,
)
from tamiz.runtime import run_concurrently, create_small_df
from tamiz.sources.paths import CandidatePaths


def fit_three_models(usable: DataFrame) -> dict[str, LogisticFit]:
    """Fit the ``full``, ``stepwise`` and ``chosen`` models, omitting any that cannot be fitted."""
    tasks = {
        "steps": lambda: eliminate_terms(usable),
        "chosen": lambda: fit_chosen_model(usable),
    }
    steps, chosen_fit = run_concurrently(usable.sparkSession, tasks).values()
    fits = {"full": steps[0].fit, "stepwise": steps[-1].fit} if steps else {}
    return {**fits, "chosen": chosen_fit} if chosen_fit else fits


def calibration(usable: DataFrame, fit: LogisticFit) -> DataFrame:
    """Return the Hosmer-Lemeshow table for a fitted model, by decile."""
    calibration_df = hosmer_lemeshow(
        with_columns(usable, probability=fit.probability()), TARGET, "probability"
    )
    return calibration_df.withColumnRenamed("group_no", "decile")


def myopia_logistic_fit(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Return the coefficients of the full and chosen models, with significance tests and odds ratios."""
    coefficients_df = odds_ratios(
        spark,
        logistic_regressions(
            read_usable_exams(spark, data_dir), TARGET, MODEL_FEATURES
        ),
    )
    return coefficients_df.select(
        "model",
        "term",
        "estimate",
        "std_error",
        "z_value",
        "p_value",
        "odds_ratio",
        "n_rows",
    )


def myopia_stepwise(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Select predictors by backward elimination on AIC, returning one row per step."""
    return step_table(spark, eliminate_terms(read_usable_exams(spark, data_dir)))


def myopia_deviance_table(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Compare the full, stepwise and chosen models by deviance and AIC."""
    fits = fit_three_models(read_usable_exams(spark, data_dir))
    return compare_deviance(spark, fits if len(fits) == 3 else {})


def myopia_variance_inflation(
    spark: SparkSession, data_dir: CandidatePaths
) -> DataFrame:
    """Compute variance inflation factors to check the full and chosen models for collinearity."""
    return variance_inflation(
        spark,
        logistic_regressions(
            read_usable_exams(spark, data_dir), TARGET, MODEL_FEATURES
        ),
    )


def myopia_hosmer_lemeshow(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Test the chosen model's calibration by comparing observed and expected cases per predicted probability decile."""
    schema = "decile int, n_rows bigint, observed bigint, expected double, statistic double, df int, p_value double"
    return _diagnose_chosen_model(
        read_usable_exams(spark, data_dir), calibration, schema
    )


def myopia_leverage_cooks(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Return per-exam leverage and Cook's distance for the chosen model, flagging values above standard thresholds."""
    schema = (
        "row_no bigint, probability double, leverage double, cooks_distance double, high_leverage boolean,"
        " high_cooks boolean"
    )
    usable_df = read_usable_exams(spark, data_dir)
    return _diagnose_chosen_model(
        usable_df, lambda df, fit: leverage_and_cooks(df, fit, "row_no"), schema
    )


def myopia_influence(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Compute leave-one-out influence measures for the chosen model and flag influential exams."""
    dfbetas_ddl = "".join(
        f"dfbetas_{term} double, " for term in [INTERCEPT, *MODEL_FEATURES["chosen"]]
    )
    schema = f"row_no bigint, student_residual double, dffits double, cov_ratio double, {dfbetas_ddl}is_influential boolean"
    usable_df = read_usable_exams(spark, data_dir)
    return _diagnose_chosen_model(
        usable_df, lambda df, fit: influence_measures(df, fit, "row_no"), schema
    )


def _diagnose_chosen_model(
    usable: DataFrame,
    diagnostic_fn: Callable[[DataFrame, LogisticFit], DataFrame],
    empty_result_schema: str,
) -> DataFrame:
    fit = fit_chosen_model(usable)
    return (
        diagnostic_fn(usable, fit)
        if fit
        else create_small_df(usable.sparkSession, [], empty_result_schema)
    )
