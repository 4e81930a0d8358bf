"""Distributions of body measurements and their relationship to body fat."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions.sql import all_not_null, aliased_columns
from tamiz.models.linear import LinearModel, fit_linear_regression, linear_summary
from tamiz.operators.correlation import correlation_matrix, trend_lines
from tamiz.operators.distributions import (
    boxplot_stats,
    histogram_density,
    histogram_width,
    kernel_density,
    find_outliers,
)
from tamiz.operators.profiling import describe_numeric
from tamiz.operators.reshape import to_long
from tamiz.operators.selection import (
    drop_columns,
    drop_null_rows,
    non_finite_to_null,
    rows_with_null,
    select_columns,
)
from tamiz.plans.tables import BODY_MEASURES
from tamiz.sources.outputs import JobOutput
from tamiz.sources.paths import CandidatePaths

TARGET = "grc"
MEASURES = BODY_MEASURES.of_type("double")
PREDICTORS = [name for name in MEASURES if name != TARGET]
BIN_WIDTH = 5
DENSITY_BINS = 20


def body_fat_study(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Write all report tables and return the body fat regression summary, with significance tests for each term."""
    raw = BODY_MEASURES.read(spark, data_dir)
    complete_df = drop_null_rows(raw, MEASURES)
    reports = {
        "density_curves": partial(kernel_density, complete_df, MEASURES),
        "boxplots": partial(boxplot_stats, complete_df, MEASURES),
        "summary_of_all_rows": partial(describe_numeric, raw, MEASURES),
        "summary_of_complete_rows": partial(describe_numeric, complete_df, MEASURES),
        "model": lambda: linear_summary(
            spark, fit_linear_regression(complete_df, TARGET, PREDICTORS)
        ),
        "density_histograms": partial(
            histogram_density, complete_df, MEASURES, DENSITY_BINS
        ),
        "histograms": partial(histogram_width, complete_df, MEASURES, BIN_WIDTH),
        "trends": partial(trend_lines, complete_df, TARGET, PREDICTORS),
        "correlations": partial(correlation_matrix, complete_df, MEASURES),
        "incomplete_rows": partial(rows_with_null, raw, MEASURES, "row_no"),
    }
    return JobOutput(spark, "body_fat_study", output_dir).write_all(reports)["model"]


def body_fat_estimates(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a linear model, then predict body fat for every patient with all predictors, labelled or not.

    Predictions use the reloaded model. Also writes the minimum, maximum and quartiles of the residuals.
    """
    output = JobOutput(spark, "body_fat_estimates", output_dir)
    patients = non_finite_to_null(BODY_MEASURES.read(spark, data_dir))
    fitted_model = LinearModel.from_fit(
        fit_linear_regression(patients, TARGET, PREDICTORS)
    )
    model = LinearModel.from_table(output.write("model", fitted_model.to_table(spark)))
    estimates = patients.select(
        "row_no",
        TARGET,
        *aliased_columns(grc_estimate=model.score(), in_fit=all_not_null(MEASURES)),
    )
    output.write(
        "residuals",
        describe_numeric(estimates.selectExpr(f"{TARGET} - grc_estimate AS residual")),
    )
    return estimates


def body_incomplete_rows(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Return the patients with missing measurements and the names of the affected columns."""
    return rows_with_null(BODY_MEASURES.read(spark, data_dir), MEASURES, "row_no")


def body_long_table(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Unpivot complete records to one row per patient and measurement, keeping body fat on each row."""
    long_df = to_long(
        _read_complete_rows(spark, data_dir),
        ["row_no", TARGET],
        PREDICTORS,
        values_to="valor",
    )
    return select_columns(long_df, ["row_no", "variable", "valor", TARGET])


def body_histograms(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Compute a histogram for each measurement with a bin width of 5."""
    return histogram_width(_read_complete_rows(spark, data_dir), MEASURES, BIN_WIDTH)


def body_kernel_density(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Compute a kernel density estimate for each measurement, using a bandwidth that is robust to outliers."""
    return kernel_density(_read_complete_rows(spark, data_dir), MEASURES)


def body_density_histograms(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Compute a 20-bin density histogram for each measurement."""
    return histogram_density(
        _read_complete_rows(spark, data_dir), MEASURES, DENSITY_BINS
    )


def body_boxplots(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Compute boxplot statistics for each measurement."""
    return boxplot_stats(_read_complete_rows(spark, data_dir), MEASURES)


def body_correlations(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Compute the correlation matrix of all measurements over the complete rows."""
    return correlation_matrix(
        BODY_MEASURES.read(spark, data_dir), MEASURES, nulls="complete"
    )


def body_outlier_rows(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """List the measurements outside the boxplot fences for review, without removing them from the data."""
    return find_outliers(
        _read_complete_rows(spark, data_dir), MEASURES, "row_no"
    ).withColumnRenamed("value", "valor")


def body_trend_lines(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Fit the straight trend of body fat on each other measure alone."""
    return trend_lines(_read_complete_rows(spark, data_dir), TARGET, PREDICTORS)


def body_quartiles_approx(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Compute each measurement's exact minimum and maximum and approximate quartiles in a single pass."""
    summary = describe_numeric(
        BODY_MEASURES.read(spark, data_dir), MEASURES, exact=False
    )
    return drop_columns(summary, ["mean", "sd"]).withColumnRenamed(
        "column_name", "variable"
    )


def _read_complete_rows(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    return drop_null_rows(BODY_MEASURES.read(spark, data_dir), MEASURES)
