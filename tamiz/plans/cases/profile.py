"""Profiling reports on the raw case register, used to derive the cleaning rules."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions.sql import any_of, with_columns, literal, aliased_columns
from tamiz.functions.text import contains_all, is_informative
from tamiz.operators.cleaning import clean_serial_dates, flags_to_int, normalize_text
from tamiz.operators.consistency import (
    contradiction_report,
    indicator_totals,
    count_non_numeric_values,
    positive_counts_by_cohort,
    reconcile_total,
)
from tamiz.operators.profiling import (
    LevelCounts,
    describe_numeric,
    distinct_profile,
    frequency_table,
    low_information_columns,
    top_k_values,
)
from tamiz.operators.selection import (
    drop_columns,
    filter_rows,
    select_by_type,
    select_columns,
)
from tamiz.plans.cases.cleaning import (
    EARLIEST_EXPIRY_SERIAL,
    EXPIRY,
    LABEL,
    MEASURE_IN_FORCE,
    PROTECTION_MEASURES,
    NULL_LABEL,
    TEXT_COLUMNS,
    UNTIL_JUNE_WORDS,
    apply_row_level_cleaning,
    clean_text,
    read_rules,
)
from tamiz.plans.tables import CASE_REGISTER, VIOLENCE_FLAGS
from tamiz.runtime import checkpoint
from tamiz.sources.outputs import JobOutput
from tamiz.sources.paths import CandidatePaths

CATEGORICAL_COLUMNS = CASE_REGISTER.of_type("string", "boolean")

# Cohort predicates for cases without a recorded complaint.
COHORTS = {"NO": f"{LABEL} = 'NO'", "NULO": f"{LABEL} IS NULL"}

# Uninformative answers, matched case-insensitively against raw and trimmed values respectively.
NEGATIVE_ANSWERS = ("no", "no ", "sin datos", "s/d")
STRIPPED_NEGATIVE_ANSWERS = ("no", "sin datos", "s/d", "")


def case_register_profile(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Profile the raw register and write all reports. Returns one summary row per column."""
    output = JobOutput(spark, "case_register_profile", output_dir)
    raw = CASE_REGISTER.read(spark, data_dir)
    level_counts = LevelCounts(raw, order_by="case_id").store()
    flag_counts, flag_mismatches = _check_flag_totals(raw)
    reports = {
        "columns": lambda: with_columns(
            level_counts.summary(), top_value="if(kind = 'number', NULL, top_value)"
        ),
        "distinct_values": level_counts.examples,
        "frequencies": partial(
            level_counts.frequencies, NULL_LABEL, CATEGORICAL_COLUMNS
        ),
        "numeric_summary": partial(
            describe_numeric, raw, CASE_REGISTER.of_type("double")
        ),
        "flag_total_counts": flag_counts,
        "flag_total_mismatches": flag_mismatches,
        "evidence_by_cohort": partial(_count_evidence_by_cohort, raw),
        "label_contradictions": partial(_find_label_contradictions, raw),
    }
    return output.write_all(reports)["columns"]


def case_distinct_values(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """List each text column's distinct raw values by first occurrence, or only the first five if it has over 50."""
    profile = distinct_profile(
        CASE_REGISTER.read(spark, data_dir), TEXT_COLUMNS, "case_id"
    )
    return profile.withColumnRenamed("first_seen", "first_case_id")


def case_frequency_tables(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Return the count and percentage of cases for each raw value, including null, in the text and flag columns."""
    return frequency_table(
        CASE_REGISTER.read(spark, data_dir), CATEGORICAL_COLUMNS, NULL_LABEL
    )


def case_top_values(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Return the ten most frequent raw staff teams, and the top five teams and neighbourhoods after cleaning."""
    raw = with_columns(
        CASE_REGISTER.read(spark, data_dir),
        as_typed=f"coalesce(profesionales, {literal(NULL_LABEL)})",
    )
    values_df = clean_text(
        raw, ["profesionales", "barrio"], read_rules(spark, data_dir)
    ).selectExpr(
        "as_typed AS profesionales_raw",
        "profesionales AS profesionales_clean",
        "barrio AS barrio_clean",
    )
    top_values = top_k_values(
        values_df,
        {"profesionales_raw": 10, "profesionales_clean": 5, "barrio_clean": 5},
    )
    return top_values.withColumnRenamed("column_name", "list_name")


def case_low_information_columns(
    spark: SparkSession, data_dir: CandidatePaths
) -> DataFrame:
    """Flag constant, near-constant and high-cardinality columns, ignoring case and surrounding whitespace."""
    cases = drop_columns(CASE_REGISTER.read(spark, data_dir), ["case_id"])
    return low_information_columns(normalize_text(cases, TEXT_COLUMNS))


def case_flag_total_check(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Return the cases whose manually entered count of violence types differs from the sum of their flags."""
    summary, mismatches = _check_flag_totals(CASE_REGISTER.read(spark, data_dir))
    counts = (
        JobOutput(spark, "case_flag_total_check", output_dir)
        .write("flag_total_counts", summary)
        .first()
    )
    return with_columns(
        mismatches, n_checked=f"{counts.n_checked}L", n_matching=f"{counts.n_matching}L"
    )


def case_evidence_by_cohort(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Count how often cases without a recorded complaint still have court or social data."""
    return _count_evidence_by_cohort(CASE_REGISTER.read(spark, data_dir))


def case_label_contradictions(
    spark: SparkSession, data_dir: CandidatePaths
) -> DataFrame:
    """Find cases with court evidence but no recorded complaint, returning one example per distinct finding."""
    return _find_label_contradictions(CASE_REGISTER.read(spark, data_dir))


def case_expiry_text_values(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Count non-numeric expiry values and flag those already handled by a cleaning rule."""
    value_counts = count_non_numeric_values(CASE_REGISTER.read(spark, data_dir), EXPIRY)
    return with_columns(
        value_counts, has_rule=contains_all("value_text", UNTIL_JUNE_WORDS)
    )


def case_violence_totals(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Count the cases flagged with each type of violence."""
    flags = flags_to_int(select_by_type(CASE_REGISTER.read(spark, data_dir), "flag"))
    return indicator_totals(flags, prefix="").toDF("violence", "n_cases")


def case_expiry_by_month(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Count protection measures by expiry month and cleaned label, for follow-up planning."""
    clean_df = apply_row_level_cleaning(
        CASE_REGISTER.read(spark, data_dir), read_rules(spark, data_dir)
    )
    expiry_counts = checkpoint(
        clean_df.filter(MEASURE_IN_FORCE)
        .groupBy(EXPIRY, LABEL)
        .agg(*aliased_columns(n_cases="count(*)"))
    )
    dated_counts = clean_serial_dates(
        expiry_counts, EXPIRY, EARLIEST_EXPIRY_SERIAL, as_date=True
    ).filter(f"{EXPIRY} IS NOT NULL")
    return dated_counts.groupBy(
        *aliased_columns(expiry_month=f"trunc({EXPIRY}, 'month')"), LABEL
    ).agg(*aliased_columns(n_cases="sum(n_cases)"))


def _check_flag_totals(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    int_flags_df = flags_to_int(raw, VIOLENCE_FLAGS)
    return reconcile_total(
        int_flags_df,
        VIOLENCE_FLAGS,
        "cant_tipos_violencias_por_persona",
        "case_id",
        out="flag_sum",
    )


def _count_evidence_by_cohort(raw: DataFrame) -> DataFrame:
    answer_cols = [PROTECTION_MEASURES, "personas_a_cargo", "red_vincular"]
    predicates = {
        name: is_informative(name, NEGATIVE_ANSWERS, strip=False)
        for name in answer_cols
    }
    cohort_cases = filter_rows(raw, any_of(COHORTS.values()))
    return positive_counts_by_cohort(
        cohort_cases, COHORTS, {**predicates, EXPIRY: f"{EXPIRY} IS NOT NULL"}
    )


def _find_label_contradictions(raw: DataFrame) -> DataFrame:
    court_df = select_columns(raw, ["case_id", LABEL, PROTECTION_MEASURES, EXPIRY])
    negatives_by_column = {PROTECTION_MEASURES: STRIPPED_NEGATIVE_ANSWERS, EXPIRY: ()}
    contradictions = contradiction_report(
        court_df, LABEL, any_of(COHORTS.values()), negatives_by_column, ["case_id"]
    )
    return contradictions.withColumnRenamed("n_rows", "n_cases")
