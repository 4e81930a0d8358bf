"""Summary statistics and chart data for the passenger survey."""

from pyspark.sql import DataFrame, SparkSession

from tamiz.operators.distributions import (
    boxplot_stats_from_long,
    histogram_density,
    kernel_density,
)
from tamiz.operators.profiling import (
    BY_FREQUENCY,
    BY_VALUE,
    describe_numeric,
    ordered_counts,
)
from tamiz.operators.reshape import finite_values
from tamiz.operators.selection import head, select_by_type
from tamiz.plans.flights.cleaning import (
    DELAY_BANDS,
    TARGET,
    TEXT_COLUMNS,
    read_labelled_responses,
    survey_clean,
)
from tamiz.plans.tables import FLIGHT_SURVEYS, RATINGS
from tamiz.runtime import checkpoint
from tamiz.sources.paths import CandidatePaths

MEASUREMENTS = ("age", "flight_distance", "departure_delay", "arrival_delay")
NUMERIC_COLUMNS = (*MEASUREMENTS, *RATINGS)


def survey_first_rows(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Preview the text columns of the first ten raw rows."""
    return head(
        select_by_type(FLIGHT_SURVEYS.read(spark, data_dir), "text", keep=["row_no"]),
        10,
        ["row_no"],
    )


def survey_describe(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for the raw measurements and ratings."""
    return describe_numeric(FLIGHT_SURVEYS.read(spark, data_dir), NUMERIC_COLUMNS)


def survey_level_counts(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Return value counts in chart order: text by frequency, ratings by value and delays by increasing severity."""
    sort_orders = {
        **dict.fromkeys(TEXT_COLUMNS, BY_FREQUENCY),
        **dict.fromkeys(RATINGS, BY_VALUE),
        **dict.fromkeys(["departure_band", "arrival_band"], DELAY_BANDS.levels),
    }
    return ordered_counts(survey_clean(spark, data_dir), sort_orders).toDF(
        "variable", "level_name", "ordinal", "n_rows"
    )


def survey_boxplots(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Compute boxplot statistics for each measurement and rating, overall and by known satisfaction label."""
    labelled = survey_clean(spark, data_dir).selectExpr(
        "*", f"if({TARGET} IS NULL, NULL, satisfaction) AS known"
    )
    counts = (
        finite_values(labelled, NUMERIC_COLUMNS, ["known"])
        .groupBy("known", "variable", "value")
        .count()
    )
    grouped = counts.selectExpr(
        "*", "explode(array_compact(array('all', known))) AS group_name"
    )
    return boxplot_stats_from_long(grouped, ["group_name"], weight="count")


def survey_density_histograms(
    spark: SparkSession, data_dir: CandidatePaths
) -> DataFrame:
    """Compute density histograms of age, distance and delays per target class, using 30 shared bins."""
    return histogram_density(
        checkpoint(_read_measurements(spark, data_dir)),
        MEASUREMENTS,
        bins=30,
        by=["target"],
    )


def survey_kernel_density(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Compute kernel density estimates of age, distance and delays per target class, on a shared 200-point grid."""
    return kernel_density(
        _read_measurements(spark, data_dir),
        MEASUREMENTS,
        by=["target"],
        rule="scott",
        points=200,
    )


def _read_measurements(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    return read_labelled_responses(spark, data_dir).selectExpr(
        *MEASUREMENTS, f"{TARGET} AS target"
    )
