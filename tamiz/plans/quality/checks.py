"""Profile the raw tables for duplicates, missing values, cardinality and frequent values."""

from pyspark.sql import DataFrame, SparkSession

from tamiz.operators.profiling import duplicate_count, table_profile
from tamiz.operators.reshape import union_with_labels
from tamiz.operators.selection import select_columns
from tamiz.operators.sketches import approx_distinct_counts, approx_frequent_values
from tamiz.plans.tables import CASE_REGISTER, ENROLMENTS, MEMBERS, STUDY_TABLES
from tamiz.sources.paths import CandidatePaths

# High-cardinality columns that may be skewed towards a few values.
FRAGMENTED_COLUMNS = (
    (ENROLMENTS, ["cod_clase"]),
    (MEMBERS, ["localidad"]),
    (CASE_REGISTER, ["barrio", "profesionales"]),
)


def study_table_profiles(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """List every column of the study tables with its data type and count of non-missing values."""
    profiles = {
        table.name: table_profile(table.read(spark, data_dir)) for table in STUDY_TABLES
    }
    return union_with_labels(profiles, "table_name")


def duplicate_and_missing_counts(
    spark: SparkSession, data_dir: CandidatePaths
) -> DataFrame:
    """Return exact counts of duplicate rows, missing values and incomplete rows for each study table."""
    content_dfs = {
        table.name: select_columns(table.read(spark, data_dir), list(table.content))
        for table in STUDY_TABLES
    }
    return union_with_labels(
        {name: duplicate_count(df) for name, df in content_dfs.items()}, "table_name"
    )


def distinct_counts_approx(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Estimate per-column distinct counts for the large tables to find candidate keys and high-cardinality columns."""
    tables = (CASE_REGISTER, MEMBERS, ENROLMENTS)
    estimates = {
        table.name: approx_distinct_counts(table.read(spark, data_dir))
        for table in tables
    }
    return union_with_labels(estimates, "table_name")


def frequent_values_approx(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Return approximate counts of values with a frequency of at least 1% in each high-cardinality column."""
    frequent_values = {
        table.name: approx_frequent_values(
            table.read(spark, data_dir), cols, support=0.01
        )
        for table, cols in FRAGMENTED_COLUMNS
    }
    return union_with_labels(frequent_values, "table_name").selectExpr(
        "concat(table_name, '.', column_name) AS source_name",
        "value_text",
        "approx_count",
        "n_filled",
    )
