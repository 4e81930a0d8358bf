"""Compare each job that can be expressed in SQL with its reference query, run in DuckDB."""

import pytest

from tamiz.plans.alerts import sql as alert_sql
from tamiz.plans.alerts import training_data
from tamiz.plans.body import sql as body_sql
from tamiz.plans.body import study as body
from tamiz.plans.cases import cleaning, encoding, profile
from tamiz.plans.cases import sql as case_sql
from tamiz.plans.club import classes, enrolments, members
from tamiz.plans.club import sql as club_sql
from tamiz.plans.flights import cleaning as flight_cleaning
from tamiz.plans.flights import exploration, satisfaction
from tamiz.plans.flights import sql as flight_sql
from tamiz.plans.intake import barrios
from tamiz.plans.intake import sql as intake_sql
from tamiz.plans.myopia import classifiers
from tamiz.plans.myopia import sql as myopia_sql
from tamiz.plans.myopia import study as myopia
from tamiz.plans.quality import checks
from tamiz.plans.quality import sql as quality_sql
from tamiz.plans.shoppers import preparation
from tamiz.plans.shoppers import sql as shopper_sql
from tamiz.plans.tables import FLIGHT_SURVEYS
from tests.odd_rows import make_edge_case_responses
from tests.support import assert_matches_sql, write_table

SQL_BY_JOB = {
    cleaning.case_register_clean: case_sql.CLEAN_REGISTER,
    cleaning.case_csv_handoff: case_sql.REGISTER_AFTER_CSV,
    encoding.case_features: case_sql.FEATURES,
    encoding.case_indicator_totals: case_sql.INDICATOR_TOTALS,
    encoding.case_zone_lookup: case_sql.ZONES,
    profile.case_register_profile: case_sql.COLUMN_PROFILE,
    profile.case_distinct_values: case_sql.DISTINCT_VALUES,
    profile.case_frequency_tables: case_sql.FREQUENCY_TABLES,
    profile.case_top_values: case_sql.TOP_VALUES,
    profile.case_low_information_columns: case_sql.LOW_INFORMATION_COLUMNS,
    profile.case_flag_total_check: case_sql.FLAG_TOTAL_MISMATCHES,
    profile.case_evidence_by_cohort: case_sql.EVIDENCE_BY_COHORT,
    profile.case_label_contradictions: case_sql.LABEL_CONTRADICTIONS,
    profile.case_expiry_text_values: case_sql.EXPIRY_TEXT_VALUES,
    profile.case_violence_totals: case_sql.VIOLENCE_TOTALS,
    profile.case_expiry_by_month: case_sql.EXPIRIES_BY_MONTH,
    training_data.alert_model_table: alert_sql.MODEL_TABLE,
    flight_cleaning.survey_clean: flight_sql.CLEAN_RESPONSES,
    flight_cleaning.survey_cleaning_funnel: flight_sql.CLEANING_FUNNEL,
    exploration.survey_first_rows: flight_sql.FIRST_ROWS,
    exploration.survey_describe: flight_sql.NUMERIC_SUMMARIES,
    exploration.survey_level_counts: flight_sql.LEVEL_COUNTS,
    exploration.survey_boxplots: flight_sql.BOXPLOTS,
    exploration.survey_density_histograms: flight_sql.DENSITY_HISTOGRAMS,
    exploration.survey_kernel_density: flight_sql.DENSITY_CURVES,
    satisfaction.satisfaction_drivers: flight_sql.RATES_BY_SEGMENT,
    satisfaction.survey_satisfaction_crosstabs: flight_sql.CROSSTABS,
    satisfaction.survey_satisfaction_pivot: flight_sql.MEAN_SATISFACTION_PIVOT,
    satisfaction.survey_service_correlations: flight_sql.SERVICE_CORRELATIONS,
    satisfaction.survey_rating_auc: flight_sql.RATING_AUC,
    satisfaction.satisfaction_rates_stream: flight_sql.RATES_BY_BOARDING_BAND,
    preparation.shopper_prepare: shopper_sql.PREPARED_SHOPPERS,
    preparation.shopper_describe: shopper_sql.COLUMN_SUMMARIES,
    preparation.shopper_redundant_columns: shopper_sql.REDUNDANT_COLUMNS,
    body.body_incomplete_rows: body_sql.INCOMPLETE_ROWS,
    body.body_long_table: body_sql.LONG_TABLE,
    body.body_histograms: body_sql.HISTOGRAMS,
    body.body_kernel_density: body_sql.DENSITY_CURVES,
    body.body_density_histograms: body_sql.DENSITY_HISTOGRAMS,
    body.body_boxplots: body_sql.BOXPLOTS,
    body.body_correlations: body_sql.CORRELATIONS,
    body.body_outlier_rows: body_sql.OUTLIER_ROWS,
    body.body_trend_lines: body_sql.TREND_LINES,
    myopia.myopia_pair_correlations: myopia_sql.PAIR_CORRELATIONS,
    myopia.myopia_by_mother: myopia_sql.SHARES_BY_MOTHER,
    myopia.myopia_boxplots: myopia_sql.BOXPLOTS,
    myopia.myopia_density_histograms: myopia_sql.DENSITY_HISTOGRAMS,
    myopia.myopia_kernel_density: myopia_sql.DENSITY_CURVES,
    myopia.myopia_class_density: myopia_sql.CLASS_DENSITY_CURVES,
    classifiers.myopia_naive_bayes: myopia_sql.NAIVE_BAYES_SCORES,
    checks.duplicate_and_missing_counts: quality_sql.DUPLICATE_AND_MISSING_COUNTS,
    checks.study_table_profiles: quality_sql.TABLE_PROFILES,
    members.member_register: club_sql.REGISTRATION_OUTCOMES,
    members.member_register_stream: club_sql.MEMBERS_AFTER_REGISTRATIONS,
    members.member_search: club_sql.MEMBERS_FOUND,
    members.member_age_report: club_sql.AGE_REPORT,
    members.member_counts_at_call: club_sql.MEMBER_COUNTS_AT_CALL,
    classes.class_delete: club_sql.DELETION_OUTCOMES,
    classes.club_reference_check: club_sql.CLASS_INTEGRITY,
    enrolments.enrolment_insert_audit: club_sql.INSERT_AUDIT_LOG,
    enrolments.enrolment_state_violations: club_sql.STATE_VIOLATIONS,
    enrolments.enrolment_violation_stream: club_sql.DAILY_VIOLATIONS,
    enrolments.enrolment_update_guarded: club_sql.ENROLMENTS_AFTER_UPDATES,
    barrios.whole_text_files: intake_sql.WHOLE_TEXTS,
    barrios.barrios_csv_reload: intake_sql.PROVINCE_AFTER_RELOAD,
    barrios.barrios_upsert_stream: intake_sql.PROVINCE_AFTER_UPSERTS,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
@pytest.mark.larger
def test_job_matches_sql_on_sample_tables(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)


@parametrize_jobs
def test_job_matches_sql_on_edge_cases_across_partitions(
    spark, odd_data_dir, as_if_large, job
):
    assert_matches_sql(job(spark, odd_data_dir), SQL_BY_JOB[job], odd_data_dir)


def test_deduplication_keeps_packed_responses_differing_in_one_column(spark, tmp_path):
    write_table(tmp_path, FLIGHT_SURVEYS, make_edge_case_responses() * 2)
    input_dir = str(tmp_path)
    assert_matches_sql(
        flight_cleaning.survey_clean(spark, input_dir, narrow=True),
        flight_sql.CLEAN_RESPONSES,
        input_dir,
    )
    assert_matches_sql(
        satisfaction.survey_service_correlations(spark, input_dir),
        flight_sql.SERVICE_CORRELATIONS,
        input_dir,
    )
