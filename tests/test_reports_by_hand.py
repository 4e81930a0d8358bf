"""Check job results and side outputs against hand-calculated values. All test data is synthetic."""

import math

import pandas as pd
import pytest

from tamiz.plans import body, cases, club, flights, myopia, quality
from tamiz.plans.body.study import MEASURES as BODY_COLUMNS
from tamiz.plans.myopia.exams import MEASURES as EYE_COLUMNS
from tamiz.plans.tables import RATINGS, TABLES
from tests.support import assert_rows, write_table

VALUES = [1.0, 2.0, 3.0, 4.0, 21.0]

# Silverman's rule for these values, whose quartiles are 2 and 4.
BANDWIDTH = 0.9 * 2 / 1.34 * 5**-0.2
DENSITY_AT_ONE = sum(math.exp(-(((x - 1) / BANDWIDTH) ** 2) / 2) for x in VALUES) / (
    5 * BANDWIDTH * math.tau**0.5
)


def store(base_dir, **rows_by_table):
    for name, table in TABLES.items():
        write_table(base_dir, table, rows_by_table.get(name, []))
    return str(base_dir)


def read_output(base_dir, name):
    return pd.read_parquet(base_dir / "out" / name)


@pytest.fixture
def studies(tmp_path):
    patients = [
        {**dict.fromkeys(BODY_COLUMNS, x), "altura": 50 - 2 * x, "row_no": n}
        for n, x in enumerate(VALUES)
    ]
    answers = [("Si", "Si"), ("Si", "No"), ("No", "No"), ("No", "No"), ("No", "No")]
    exams = [
        {**dict.fromkeys(EYE_COLUMNS, x), "mio": mio, "ma": ma}
        for x, (mio, ma) in zip(VALUES, answers)
    ]
    return store(
        tmp_path,
        body_measures=[*patients, {"row_no": 9, "grc": 500.0}],
        eye_exams=[*exams, {"mio": "si"}],
    )


def test_body_distributions_from_standalone_jobs_and_study_outputs(
    spark, studies, tmp_path
):
    assert body.body_fat_study(spark, studies, str(tmp_path / "out")).collect() == []

    def get_job_and_study_outputs(job, name):
        return job(spark, studies).toPandas(), read_output(tmp_path, name)

    for pdf in get_job_and_study_outputs(
        body.body_density_histograms, "density_histograms"
    ):
        non_empty_bins = pdf[(pdf.variable == "grc") & (pdf.n_rows > 0)]
        assert dict(
            zip(non_empty_bins.bin_no, non_empty_bins.density)
        ) == pytest.approx(dict.fromkeys([0, 1, 2, 3, 19], 0.2))
    for pdf in get_job_and_study_outputs(body.body_boxplots, "boxplots"):
        boxplot = pdf.set_index("variable").loc["grc"]
        assert list(
            boxplot[["q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"]]
        ) == [2, 3, 4, 1, 4, 1]
    for pdf in get_job_and_study_outputs(body.body_correlations, "correlations"):
        signs = [
            -1 if (a == "altura") != (b == "altura") else 1
            for a, b in zip(pdf.variable_a, pdf.variable_b)
        ]
        assert (
            list(pdf.r) == pytest.approx(signs) and len(pdf) == len(BODY_COLUMNS) ** 2
        )
    curves_pdf = read_output(tmp_path, "density_curves").set_index(
        ["variable", "point_no"]
    )
    assert curves_pdf.density["grc", 0] == pytest.approx(DENSITY_AT_ONE)
    assert read_output(tmp_path, "trends").set_index("variable").slope[
        "altura"
    ] == pytest.approx(-0.5)
    assert sorted(
        read_output(tmp_path, "histograms")
        .query("variable == 'grc' and n_rows > 0")
        .n_rows
    ) == [1, 2, 2]
    assert list(read_output(tmp_path, "incomplete_rows").row_no) == [9]
    for name, expected_max in (
        ("summary_of_all_rows", 500),
        ("summary_of_complete_rows", 21),
    ):
        assert (
            read_output(tmp_path, name).set_index("column_name").max_value["grc"]
            == expected_max
        )


def test_myopia_distributions_and_naive_bayes_parameters(spark, studies, tmp_path):
    expected_shares = [
        ("Si", "Si", 1, 100.0),
        ("Si", "No", 0, 0.0),
        ("No", "Si", 1, 25.0),
        ("No", "No", 3, 75.0),
    ]
    assert_rows(myopia.myopia_by_mother(spark, studies), expected_shares)
    boxplots_df = (
        myopia.myopia_boxplots(spark, studies)
        .filter("variable = 'al'")
        .select("mio", "q1", "median", "q3")
    )
    assert_rows(boxplots_df, [("Si", 1.25, 1.5, 1.75), ("No", 3.5, 4.0, 12.5)])
    bins_df = myopia.myopia_density_histograms(spark, studies).filter(
        "variable = 'al' AND n_rows > 0"
    )
    assert_rows(
        bins_df.select("bin_no", "density"),
        [(bin_no, 0.3) for bin_no in (0, 1, 3, 4, 29)],
    )
    first_point_df = myopia.myopia_kernel_density(spark, studies).filter(
        "variable = 'al' AND point_no = 0"
    )
    assert_rows(
        first_point_df.select("x", "bandwidth", "density"),
        [(1.0, BANDWIDTH, DENSITY_AT_ONE)],
    )

    myopia.myopia_naive_bayes(spark, studies, str(tmp_path / "out"))
    class_means_pdf = read_output(tmp_path, "parameters").query(
        "variable == 'al' and parameter == 'mean'"
    )
    assert sorted(class_means_pdf.value) == pytest.approx([1.5, 28 / 3])


def test_study_table_profiles_count_non_null_values(spark, studies):
    profile_df = quality.study_table_profiles(spark, studies).filter(
        "table_name = 'body_measures'"
    )
    counts = {row.column_name: row.n_filled for row in profile_df.collect()}
    assert counts == {**dict.fromkeys(BODY_COLUMNS, 5), "grc": 6, "row_no": 6}


def test_many_unknown_labels_appear_in_crosstabs_without_affecting_rates(
    spark, tmp_path
):
    def make_response(label, rating):
        string_fields = {
            "gender": "f",
            "customer_type": "loyal",
            "type_of_travel": "work",
            "travel_class": f"class {rating}",
        }
        numeric_fields = {
            "age": 30,
            "flight_distance": 100,
            "departure_delay": 0,
            "arrival_delay": 0.0,
        }
        return {
            **string_fields,
            **numeric_fields,
            **dict.fromkeys(RATINGS, rating),
            "satisfaction": label,
        }

    responses = [make_response("satisfied", 5)] * 3 + [
        make_response("neutral or dissatisfied", 1)
    ]
    responses += [make_response(f"stray {n}", 1) for n in range(10_001)]
    input_dir = store(
        tmp_path,
        flight_surveys=[
            {**row, "row_no": n, "passenger_id": n} for n, row in enumerate(responses)
        ],
    )

    rates_df = flights.satisfaction_drivers(spark, input_dir, str(tmp_path / "out"))
    assert_rows(
        rates_df.select("n_rows", "satisfied_rate", "service_r"),
        [(3, 1.0, 1.0), (1, 0.0, 1.0)] * 10,
    )
    standalone_pdf = flights.survey_satisfaction_crosstabs(spark, input_dir).toPandas()
    for crosstab_pdf in (
        standalone_pdf,
        read_output(tmp_path, "satisfaction_by_trait"),
    ):
        assert set(crosstab_pdf.groupby(["variable", "level_name"]).size()) == {10_003}
        level_pdf = crosstab_pdf[crosstab_pdf.level_name == "class 5"].set_index(
            "satisfaction"
        )
        assert (
            level_pdf.n_rows["satisfied"],
            level_pdf.pct["satisfied"],
            level_pdf.n_rows.sum(),
        ) == (3, 100, 3)
    assert read_output(
        tmp_path, "mean_by_age_band_and_type_of_travel"
    ).values.tolist() == [["Jovenes", "work", 4, 3, 0.75]]
    for name in (
        "mean_by_age_band_and_travel_class",
        "mean_by_type_of_travel_and_travel_class",
    ):
        assert read_output(tmp_path, name).set_index("travel_class").rate.to_dict() == {
            "class 1": 0,
            "class 5": 1,
        }
    assert list(read_output(tmp_path, "ratings_by_correlation").r) == pytest.approx(
        [1] * len(RATINGS)
    )
    assert set(read_output(tmp_path, "cleaning_funnel").n_rows) == {len(responses)}


def test_register_profile_writes_side_outputs(spark, tmp_path):
    register = [
        {"case_id": n, "edad": x, "genero": "f" if n else None}
        for n, x in enumerate(VALUES)
    ]
    register[0] |= {
        "cant_tipos_violencias_por_persona": 2.0,
        "denuncio": "NO",
        "medidas_de_proteccion": "perimetral",
    }
    cases.case_register_profile(
        spark, store(tmp_path, case_register=register), str(tmp_path / "out")
    )
    genders_pdf = read_output(tmp_path, "frequencies").query("column_name == 'genero'")
    assert dict(zip(genders_pdf.is_null, genders_pdf.pct)) == {True: 20, False: 80}
    assert list(
        read_output(tmp_path, "distinct_values")
        .query("column_name == 'genero'")
        .value_text
    ) == ["f"]
    assert read_output(tmp_path, "numeric_summary").set_index("column_name")["mean"][
        "edad"
    ] == pytest.approx(6.2)
    assert read_output(tmp_path, "flag_total_counts").values.tolist() == [[1, 0, 1]]
    assert list(read_output(tmp_path, "flag_total_mismatches").case_id) == [0]
    assert list(read_output(tmp_path, "label_contradictions").case_id) == [0]
    assert read_output(tmp_path, "evidence_by_cohort").n_positive.sum() == 1


def test_club_jobs_write_updated_tables_and_rejected_statements(spark, tmp_path):
    requests = [("delete_class", "busy", 1, None), ("delete_class", "idle", 1, None)]
    requests += [
        ("insert_enrolment", "busy", 1, None),
        ("insert_enrolment", None, 2, None),
    ]
    requests += [
        ("insert_enrolment", "busy", 2, None),
        ("update_enrolment", "busy", 1, "Cancelada"),
    ]
    columns = ("request_kind", "cod_clase", "dni", "estado")
    session_key = {"cod_clase": "busy", "nro_sesion": 1}
    request_log = [
        {**session_key, **dict(zip(columns, row)), "request_id": n, "statement_id": n}
        for n, row in enumerate(requests)
    ]
    input_dir = store(
        tmp_path,
        club_classes=[{"cod_clase": code} for code in ("busy", "idle", "other")],
        class_sessions=[session_key],
        enrolments=[{**session_key, "dni_socio": 1, "estado": "Confirmada"}],
        club_requests=request_log,
    )
    club.class_delete(spark, input_dir, str(tmp_path / "out"))
    assert sorted(read_output(tmp_path, "club_classes").cod_clase) == ["busy", "other"]
    club.enrolment_insert_audit(spark, input_dir, str(tmp_path / "out"))
    assert sorted(read_output(tmp_path, "refused_statements").values.tolist()) == [
        [2, "existing_key"],
        [3, "null_key"],
    ]
    club.enrolment_update_guarded(spark, input_dir, str(tmp_path / "out"))
    assert read_output(tmp_path, "refused_statements").values.tolist() == [
        [5, "locked_state"]
    ]
