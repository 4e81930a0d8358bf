"""Check the main jobs' physical plans for column pruning, predicate pushdown and shuffle counts."""

import re

import pytest

from tamiz.plans import alerts, body, cases, club, flights, intake, myopia, quality
from tamiz.plans.alerts.training_data import build_model_table_from_raw
from tamiz.plans.cases.cleaning import read_rules
from tamiz.plans.tables import CASE_REGISTER, STUDY_TABLES
from tests.support import configured


def get_physical_plan(df):
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_columns(plan):
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def get_shuffle_keys(plan):
    return {
        name
        for keys in re.findall(r"hashpartitioning\((.*)\)", plan)
        for name in re.findall(r"(\w+)#", keys)
    }


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (flights.survey_clean, 1),
        (flights.survey_service_correlations, 2),
        (flights.survey_satisfaction_pivot, 2),
        (cases.case_low_information_columns, 2),
        (cases.case_top_values, 2),
        (alerts.alert_split_and_weights, 0),
        (myopia.myopia_holdout_scores, 0),
        (myopia.myopia_influence, 0),
        (body.body_long_table, 0),
        (body.body_trend_lines, 1),
        (intake.whole_text_files, 0),
        (quality.frequent_values_approx, 3),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_jobs_run_in_jvm_with_expected_shuffle_count(
    spark, small_data_dir, as_if_large, job, shuffles
):
    plan = get_physical_plan(job(spark, small_data_dir))
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Python|MapInArrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_model_table_prunes_columns_and_does_not_shuffle(spark, small_data_dir):
    plan = get_physical_plan(
        build_model_table_from_raw(
            CASE_REGISTER.read(spark, small_data_dir), read_rules(spark, small_data_dir)
        )
    )
    assert "Exchange" not in plan
    assert "vivienda" in get_scanned_columns(plan) and not {
        "profesionales",
        "edad",
        "estado_civil",
    } & get_scanned_columns(plan)


def test_filters_are_pushed_down_to_scans(spark, small_data_dir):
    plan = get_physical_plan(club.enrolment_state_violations(spark, small_data_dir))
    assert (
        "EqualTo(estado,Confirmada)" in plan
        and "EqualTo(request_kind,update_enrolment)" in plan
    )
    assert "email" not in get_scanned_columns(plan)


def test_duplicate_counts_use_packed_columns_and_one_scan_per_table(
    spark, small_data_dir
):
    plan = get_physical_plan(
        quality.duplicate_and_missing_counts(spark, small_data_dir)
    )
    double_cols = {name for table in STUDY_TABLES for name in table.of_type("double")}
    assert get_shuffle_keys(plan) == {"_cells", "_joined_gaps", *double_cols}
    assert plan.count("FileScan") == len(STUDY_TABLES) and not re.search(
        "Broadcast|Sort", plan
    )


def test_responses_are_packed_once_before_shuffle_and_unpacked_once_after(
    spark, small_data_dir
):
    plan = get_physical_plan(flights.survey_service_correlations(spark, small_data_dir))
    assert get_shuffle_keys(plan) == {"_cells", "arrival_delay", "_group", "couple"}
    assert (
        plan.count("FileScan") == plan.count("concat_ws(") == plan.count("split(") == 1
    )
