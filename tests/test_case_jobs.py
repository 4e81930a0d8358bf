"""Tests for the case cleaning, encoding and alert jobs. All inline case records are synthetic."""

import datetime
import io
import math
import zipfile
from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tamiz.models import boosting
from tamiz.models.boosting import BoostingParams
from tamiz.plans.alerts import comparison, ridge, training_data
from tamiz.plans.alerts.sql import MODEL_TABLE
from tamiz.plans.cases import cleaning, encoding, profile
from tamiz.plans.cases.sql import FEATURES as CASE_FEATURES
from tamiz.plans.intake.exports import case_workbook_ingest
from tamiz.plans.tables import CASE_REGISTER, CASE_RULES, SOURCE_FILES, VIOLENCE_FLAGS
from tests import brute_force
from tests.support import (
    assert_rows,
    collect_column,
    read_records,
    run_sql,
    write_table,
)

FEATURES = list(training_data.FEATURES)
TARGET = encoding.TARGET


def load_model_table(input_dir):
    columns, rows = run_sql(MODEL_TABLE, input_dir)
    return (
        pd.DataFrame(rows, columns=[name for name, _ in columns])
        .set_index("case_id")
        .sort_index()
    )


def fit_ridge_coefficients(table):
    labelled = table.dropna()
    return brute_force.ridge(labelled[FEATURES], labelled[TARGET])


def compute_ridge_scores(table, coefficients):
    return pd.Series(
        brute_force.add_intercept(table[FEATURES]) @ coefficients, table.index
    )


def balanced_accuracy(tp, fp, fn, tn):
    return (tp / (tp + fn) + tn / (tn + fp)) / 2


def read_csv_folder(folder):
    return pd.concat(
        pd.read_csv(part_file, keep_default_na=False)
        for part_file in folder.glob("*.csv")
    )


@pytest.fixture
def register(tmp_path, small_data_dir):
    """Return a function that writes the given cases and the sample rules, then returns their directory."""

    def write_cases(*cases):
        write_table(
            tmp_path / "in", CASE_RULES, read_records(small_data_dir, CASE_RULES)
        )
        write_table(
            tmp_path / "in",
            CASE_REGISTER,
            [{**case, "case_id": index} for index, case in enumerate(cases)],
        )
        return str(tmp_path / "in")

    return write_cases


@pytest.fixture(scope="module")
def labelled(data_dir):
    table = load_model_table(data_dir).dropna()
    return table.assign(
        score=compute_ridge_scores(table, fit_ridge_coefficients(table))
    )


def test_missing_label_is_imputed_as_yes_only_with_measure_and_expiry(spark, register):
    cases = [
        (None, "Exclusión", "45474"),
        (None, "Exclusión", "45473"),
        (" ", "NO ", "45809"),
        ("NO", "Exclusión", "45809"),
    ]
    cases += [("Sin Dato", "sin datos", "Hasta  Junio"), ("SI ", None, None)]
    input_dir = register(
        *(
            dict(
                zip(
                    (cleaning.LABEL, cleaning.PROTECTION_MEASURES, cleaning.EXPIRY),
                    case,
                )
            )
            for case in cases
        )
    )
    cleaned_df = cleaning.case_register_clean(spark, input_dir).orderBy("case_id")
    assert collect_column(cleaned_df, cleaning.LABEL) == [
        "si",
        "no",
        "no",
        "no",
        "si",
        "si ",
    ]


def test_cleaning_writes_csv_and_reports(spark, odd_data_dir, tmp_path):
    cleaned_df = cleaning.case_register_clean(
        spark, [str(tmp_path / "absent"), odd_data_dir], str(tmp_path)
    )
    exported = read_csv_folder(tmp_path / "clean_register_csv")
    assert list(exported.columns) == cleaned_df.columns
    assert_rows(
        cleaned_df.select("case_id", "motivo_de_consulta"),
        zip(exported.case_id.tolist(), exported.motivo_de_consulta),
    )
    assert set(
        pd.read_parquet(tmp_path / "value_counts").groupby("column_name").n_rows.sum()
    ) == {len(exported)}
    null_counts = pd.read_parquet(tmp_path / "null_counts")
    assert set(null_counts.column_name[null_counts.n_missing > 0]) == {
        cleaning.EXPIRY,
        "cant_tipos_violencias_por_persona",
    }


def test_wide_table_has_one_column_per_indicator_and_no_target_leakage(
    spark, odd_data_dir, tmp_path
):
    encoding.case_features(spark, odd_data_dir, str(tmp_path))
    wide = read_csv_folder(tmp_path / "features_csv")
    totals = pd.read_parquet(tmp_path / "indicator_totals")
    indicators = wide.drop(columns=["case_id", *encoding.NUMERIC_FEATURES, TARGET])
    assert {"NE_OTROS", "NE_otros__2"} <= set(wide.columns) and not set(
        encoding.LEAKING_COLUMNS
    ) & set(wide.columns)
    assert {
        name.removesuffix("__2"): n for name, n in indicators.sum().items()
    } == dict(zip(totals.indicator_name, totals.n_cases))
    assert pd.read_parquet(tmp_path / "target_counts").n_cases.sum() == len(wide)


def test_flag_total_check_reports_counts_when_all_totals_match(
    spark, register, tmp_path
):
    input_dir = register(
        {"fisica": True, "cant_tipos_violencias_por_persona": 1.0}, {"fisica": True}
    )
    assert profile.case_flag_total_check(spark, input_dir, str(tmp_path)).count() == 0
    assert pd.read_parquet(tmp_path / "flag_total_counts").values.tolist() == [
        [1, 1, 0]
    ]


def test_ridge_jobs_match_closed_form_solution(spark, any_data_dir):
    table = load_model_table(any_data_dir)
    coefficients = fit_ridge_coefficients(table)
    scores = compute_ridge_scores(table, coefficients).to_dict()
    terms = [
        (term, value, len(table.dropna()))
        for term, value in zip(["intercept", *FEATURES], coefficients.tolist())
    ]
    assert_rows(ridge.alert_ridge_fit(spark, any_data_dir), terms)
    assert_rows(
        ridge.case_alert_run(spark, any_data_dir).drop(TARGET),
        [(case_id, s, s > 0) for case_id, s in scores.items()],
    )
    alerts = [
        (case_id, s, int(table.suma_violencia[case_id]))
        for case_id, s in scores.items()
        if s > 0
    ]
    assert_rows(ridge.case_alert_stream(spark, any_data_dir), alerts)


def test_failed_run_resumes_after_last_completed_stage(
    spark, small_data_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ridge, "fit_alert_model", lambda cases: 1 / 0)
        ridge.case_alert_run(spark, small_data_dir, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(ridge, "clean_cases", pytest.fail)
        resumed_rows = ridge.case_alert_run(
            spark, small_data_dir, str(tmp_path)
        ).collect()
    assert_rows(ridge.case_alert_run(spark, small_data_dir), resumed_rows)


def test_unlabelled_register_produces_no_model_or_alerts(spark, register):
    input_dir = register({"denuncio": "quizás"})
    assert ridge.alert_ridge_fit(spark, input_dir).count() == 0
    assert_rows(ridge.case_alert_run(spark, input_dir), [(0, None, None, False)])


def test_workbook_scores_match_register_scores_for_identical_cases(
    spark, data_dir, register, tmp_path
):
    ingested = [row.asDict() for row in case_workbook_ingest(spark, data_dir).collect()]
    scores = compute_ridge_scores(
        load_model_table(register(*ingested)),
        fit_ridge_coefficients(load_model_table(data_dir)),
    ).tolist()
    expected = [
        (case["file_id"], case["sheet_row"], score, score > 0)
        for case, score in zip(ingested, scores)
    ]
    assert_rows(
        ridge.workbook_case_alerts(spark, data_dir, str(tmp_path / "out")), expected
    )
    workbooks = [
        file
        for file in read_records(data_dir, SOURCE_FILES)
        if file["folder"] == "case_workbooks"
    ]
    corrupt_file_ids = {
        file["file_id"]
        for file in workbooks
        if not zipfile.is_zipfile(io.BytesIO(file["file_bytes"]))
    }
    assert (
        set(pd.read_parquet(tmp_path / "out/unreadable_files").file_id)
        == corrupt_file_ids
    )


def test_stratified_split_is_exact_and_weights_balance_classes(spark, any_data_dir):
    split = training_data.alert_split_and_weights(spark, any_data_dir).toPandas()
    assert (
        dict(zip(split.case_id, split[TARGET]))
        == load_model_table(any_data_dir)[TARGET].dropna().to_dict()
    )
    assert (split.fold.isna() == (split.split_name == "test")).all()
    for _, cases in split.groupby(TARGET):
        train = cases.dropna()
        assert len(train) == math.ceil(4 * len(cases) / 5)
        assert (
            set(train.fold) == {1, 2, 3, 4, 5}
            and np.ptp(train.fold.value_counts()) <= 1
        )
        assert list(cases.class_weight.unique()) == pytest.approx(
            [split.fold.count() / (2 * len(train))]
        )


def test_boosted_auc_is_comparable_to_ridge(spark, data_dir, labelled):
    scored = (
        comparison.alert_boosted_scores(spark, data_dir).toPandas().set_index("case_id")
    )
    probability = scored.probability[labelled.index]
    assert (
        len(scored) == len(load_model_table(data_dir))
        and (scored.alert == (scored.probability >= 0.5)).all()
    )
    assert (
        brute_force.auc(labelled[TARGET], probability)
        >= brute_force.auc(labelled[TARGET], labelled.score) - 0.02
    )
    assert 0.45 < probability.groupby(labelled[TARGET]).mean().mean() < 0.55


def test_tuning_reports_test_metrics_only_for_best_params(spark, data_dir, labelled):
    grid = [BoostingParams(0.1, 2, 10), BoostingParams(0.1, 20, 10)]
    rows = comparison.train_alert_model(
        training_data.alert_model_table(spark, data_dir), grid
    ).collect()
    best = max(rows, key=lambda row: row.cv_recall)
    assert [(row.is_best, row.tp is not None) for row in rows] == [
        (row is best,) * 2 for row in rows
    ]
    assert (
        best.tp + best.fp + best.fn + best.tn
        == best.n_test
        == len(labelled) - best.n_train
    )
    ridge_accuracy = balanced_accuracy(
        *brute_force.confusion(labelled[TARGET], labelled.score > 0)
    )
    assert (
        balanced_accuracy(best.tp, best.fp, best.fn, best.tn) >= ridge_accuracy - 0.05
    )


def test_selects_model_with_higher_holdout_recall(spark, data_dir, labelled):
    metrics = {
        row.model: row
        for row in comparison.alert_model_choice(spark, data_dir).collect()
    }
    test_ids = collect_column(
        training_data.alert_split_and_weights(spark, data_dir).filter(
            "split_name = 'test'"
        ),
        "case_id",
    )
    test = labelled.loc[test_ids]
    train = labelled.drop(test_ids)
    ridge_confusion = brute_force.confusion(
        test[TARGET], compute_ridge_scores(test, fit_ridge_coefficients(train)) > 0
    )
    assert tuple(metrics["ridge"][1:8]) == (
        len(train),
        len(test),
        test[TARGET].sum(),
        *ridge_confusion,
    )
    assert (
        balanced_accuracy(*metrics["boosted"][4:8])
        >= balanced_accuracy(*ridge_confusion) - 0.05
    )
    assert [name for name, row in metrics.items() if row.chosen] == [
        max(metrics, key=lambda name: metrics[name].recall)
    ]


def test_selecting_fifteen_features_preserves_holdout_auc(spark, data_dir, tmp_path):
    selected = comparison.alert_feature_selection(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    families = pd.read_parquet(tmp_path / "families")
    assert (
        sorted(selected.ordinal) == list(range(1, 16))
        and selected.feature.is_unique
        and len(families) == 5
    )
    assert (
        selected.best_family[0] == families.model[families.auc.idxmax()]
        and selected.auc_all_features[0] > 0.7
    )
    assert selected.auc_chosen_features[0] > selected.auc_all_features[0] - 0.02
    first_fold_size = (
        training_data.alert_split_and_weights(spark, data_dir)
        .filter("fold = 1")
        .count()
    )
    assert set(families.tp + families.fp + families.fn + families.tn) == {
        first_fold_size
    }


def test_export_and_feature_selection_handle_over_ten_thousand_indicators(
    spark, register, tmp_path
):
    cases = [
        {"red_vincular": f"r{n}", "fisica": n % 2 == 0, "denuncio": ["no", "si"][n % 2]}
        for n in range(12_600)
    ]
    input_dir = register(*cases)
    assert encoding.case_features(
        spark, input_dir, str(tmp_path / "out")
    ).count() == len(cases)
    row_count = 0
    for part_file in (tmp_path / "out/features_csv").glob("part-*"):
        with part_file.open() as lines:
            header = next(lines, "").rstrip("\n").split(",")
            end_offsets = {
                name: 2 * (index - len(header)) for index, name in enumerate(header)
            }
            for line in lines:
                assert (
                    line.count(",") == len(header) - 1
                    and line[end_offsets[f"RV_r{line.partition(',')[0]}"]] == "1"
                )
                row_count += 1
    assert row_count == len(cases)
    best = comparison.alert_feature_selection(spark, input_dir).first()
    assert (best.feature, best.auc_chosen_features) == (
        "fisica",
        1.0,
    ) and best.variance_explained == pytest.approx(1)


def test_grid_search_reports_params_in_order_and_saved_model_scores_all_cases(
    spark, register, tmp_path, monkeypatch
):
    original_fit = boosting._TrainingSet.fit
    fitted_params = []

    def fit_one_tree(training_set, params, seed):
        fitted_params.append(params)
        return original_fit(training_set, params._replace(n_trees=1), seed)

    monkeypatch.setattr(boosting._TrainingSet, "fit", fit_one_tree)
    input_dir = register(
        *[{"fisica": True, "denuncio": "no"}, {"denuncio": "si"}] * 10,
        {"fisica": True, "denuncio": "?"},
    )
    results = sorted(
        comparison.alert_boosted_tuning(
            spark, input_dir, str(tmp_path / "out")
        ).collect()
    )
    grid = list(product((0.05, 0.1), (50, 100), (10, 20)))
    assert [row[:8] for row in results] == [
        (n, *candidate, 16, 4, 1.0, n == 1) for n, candidate in enumerate(grid, 1)
    ]
    assert [row[8:] for row in results] == [(2, 0, 0, 2, 1.0, 1.0)] + [(None,) * 6] * 7

    scored = comparison.alert_tuned_scores(
        spark, input_dir, str(tmp_path / "out")
    ).collect()
    assert Counter(fitted_params) == {grid[0]: 1} | {
        candidate: 5 for candidate in grid if candidate[1] == 100
    }
    assert {row[3:6] for row in scored} == {grid[0]}
    split_counts = {
        (1, "train", True): 8,
        (1, "test", True): 2,
        (0, "train", False): 8,
        (0, "test", False): 2,
    }
    assert Counter((row[TARGET], row.split_name, row.alert) for row in scored) == {
        **split_counts,
        (None, None, True): 1,
    }
    assert pd.read_parquet(tmp_path / "out/kept_setting").values[0, :5].tolist() == [
        *grid[0],
        1.0,
        1.0,
    ]


def test_tuned_scores_split_once_and_deduplicate_feature_rows_before_scoring(
    spark, register, monkeypatch
):
    original_score = boosting.BoostedClassifier.score
    score_calls = []
    splits = []

    def score_spy(model, df):
        score_calls.append((model, df))
        return original_score(model, df)

    def split_spy(cases):
        splits.append(training_data.split_labelled(cases))
        return splits[-1]

    monkeypatch.setattr(boosting.BoostedClassifier, "score", score_spy)
    monkeypatch.setattr(comparison, "split_labelled", split_spy)
    monkeypatch.setattr(comparison, "GRID", [BoostingParams(0.1, 2, 10)])
    input_dir = register(
        *[{"fisica": True, "denuncio": "no"}, {"denuncio": "si"}] * 10,
        {"sexual": True, "denuncio": "?"},
    )
    actual_df = comparison.alert_tuned_scores(spark, input_dir).select(
        "case_id", "probability", "alert"
    )
    model, scoring_input_df = score_calls[-1]
    expected_df = original_score(
        model, training_data.alert_model_table(spark, input_dir)
    )
    assert_rows(
        actual_df, expected_df.select("case_id", "probability", "predicted").collect()
    )
    assert (len(splits), scoring_input_df.count()) == (1, 3)


def test_unlabelled_register_produces_zero_counts_and_no_tuned_scores(spark, register):
    input_dir = register({"denuncio": "?"})
    empty_metrics = (0,) * 7 + (None, None)
    assert_rows(
        comparison.alert_model_choice(spark, input_dir),
        [("ridge", *empty_metrics, True), ("boosted", *empty_metrics, False)],
    )
    assert comparison.alert_tuned_scores(spark, input_dir).collect() == []


def test_bias_audit_counts_each_labelled_case_under_all_its_indicators(
    spark, data_dir, labelled
):
    indicators = pd.Series(
        {
            case_id: joined.split("|")
            for case_id, joined, *_ in run_sql(CASE_FEATURES, data_dir)[1]
        }
    )

    def compute_metrics(cases):
        tp, fp, fn, tn = brute_force.confusion(cases[TARGET], cases.score > 0)
        ratios = [(tp, tp + fn), (fp, fp + tn), (2 * tp, 2 * tp + fp + fn)]
        return (
            tp,
            fp,
            fn,
            tn,
            *(
                numerator / denominator if denominator else None
                for numerator, denominator in ratios
            ),
        )

    groups = labelled.assign(name=indicators).explode("name").groupby("name")
    expected = [
        (name, *compute_metrics(cases), *compute_metrics(labelled)[4:6])
        for name, cases in groups
    ]
    assert_rows(ridge.alert_bias_audit(spark, data_dir), expected)


def test_expiry_by_month_counts_only_active_protection_measures(spark, register):
    cases = [
        ("perimetral", "45474"),
        ("perimetral", "45504"),
        ("exclusión", "hasta junio"),
        ("perimetral", None),
    ]
    cases += [("NO", "45474"), (None, "45474"), ("perimetral", "45473")]
    input_dir = register(
        *(
            {cleaning.PROTECTION_MEASURES: measure, cleaning.EXPIRY: expiry}
            for measure, expiry in cases
        )
    )
    expected = [
        (datetime.date(2024, 7, 1), "si", 2),
        (datetime.date(2025, 6, 1), "si", 1),
    ]
    assert_rows(profile.case_expiry_by_month(spark, input_dir), expected)


def test_violence_totals_count_cases_per_type(spark, register):
    totals_df = profile.case_violence_totals(
        spark, register({"fisica": True, "sexual": False}, {"fisica": True}, {})
    )
    assert_rows(totals_df, [(flag, 2 * (flag == "fisica")) for flag in VIOLENCE_FLAGS])
