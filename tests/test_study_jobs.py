"""Validate the models and estimates of the clinical, passenger and shopper studies against NumPy."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tamiz.functions.tails import chi_square_sf, f_quantile
from tamiz.plans.body import study as body
from tamiz.plans.flights import satisfaction
from tamiz.plans.flights.sql import CLEAN_RESPONSES
from tamiz.plans.myopia import classifiers, regression, study
from tamiz.plans.myopia.exams import MEASURES, MODEL_FEATURES
from tamiz.plans.quality import checks
from tamiz.plans.shoppers import preparation
from tamiz.plans.tables import BODY_MEASURES, EYE_EXAMS, RATINGS
from tests import brute_force
from tests.support import assert_rows, read_records, run_sql, write_table

CHOSEN_MODEL = MODEL_FEATURES["chosen"]


def read(data_dir, table_name):
    return pd.read_parquet(Path(data_dir) / f"{table_name}.parquet")


def replace_inf_with_nan(pdf):
    return pdf.replace([np.inf, -np.inf], np.nan)


def columns_to_rows(*columns):
    return zip(
        *(np.broadcast_to(values, len(columns[0])).tolist() for values in columns)
    )


def is_near_quantile(estimate, values, p, rank_error):
    n = len(values)
    return (values < estimate).sum() <= (p + rank_error) * n + 1 and (
        values <= estimate
    ).sum() >= (p - rank_error) * n - 1


@pytest.fixture(scope="module")
def exams(any_data_dir):
    pdf = replace_inf_with_nan(read(any_data_dir, "eye_exams"))
    label_map = {"Si": 1, "No": 0}
    return (
        pdf.assign(y=pdf.mio.map(label_map), ma=pdf.ma.map(label_map))
        .drop(columns="child_id")
        .dropna()
    )


def probabilities(train_pdf, eval_pdf):
    beta = brute_force.logistic(train_pdf[CHOSEN_MODEL], train_pdf.y)[0]
    log_odds = (
        sum(
            coef * eval_pdf[feature].to_numpy()
            for coef, feature in zip(beta[1:], CHOSEN_MODEL)
        )
        + beta[0]
    )
    return {
        "logistic": 1 / (1 + np.exp(-log_odds)),
        "naive_bayes": brute_force.bayes(train_pdf, eval_pdf, "y", MEASURES, "ma"),
    }


def test_coefficients_and_variance_inflation(spark, any_data_dir, exams):
    expected_coefficients, expected_vifs = [], []
    for model, features in MODEL_FEATURES.items():
        beta, covariance, _, _ = brute_force.logistic(exams[features], exams.y)
        std_errors = np.sqrt(np.diag(covariance))
        p = np.array([math.erfc(abs(z) / math.sqrt(2)) for z in beta / std_errors])
        coefficient_rows = columns_to_rows(
            ["intercept", *features],
            beta,
            std_errors,
            beta / std_errors,
            p * (p >= 1e-9),
            np.exp(beta),
            len(exams),
        )
        expected_coefficients += [(model, *row) for row in coefficient_rows]
        vifs = np.diag(np.linalg.inv(covariance[1:, 1:])) * std_errors[1:] ** 2
        expected_vifs += [
            (model, *row) for row in columns_to_rows(features, vifs, vifs >= 5)
        ]
    assert_rows(
        regression.myopia_logistic_fit(spark, any_data_dir),
        expected_coefficients,
        rel=1e-7,
    )
    assert_rows(
        regression.myopia_variance_inflation(spark, any_data_dir),
        expected_vifs,
        rel=1e-7,
    )


def test_backward_elimination_and_deviance_table(spark, any_data_dir, exams):
    def deviance(terms):
        return float(brute_force.logistic(exams[terms], exams.y)[3])

    def aic(terms):
        return deviance(terms) + 2 * len(terms) + 2

    steps = [(None, MODEL_FEATURES["full"])]
    while True:
        remaining = steps[-1][1]
        best_step = min(
            (
                (term, [other for other in remaining if other != term])
                for term in remaining
            ),
            key=lambda step: aic(step[1]),
        )
        if aic(best_step[1]) >= aic(remaining):
            break
        steps.append(best_step)
    expected_steps = [
        (i, dropped, ",".join(terms), deviance(terms), aic(terms), terms == remaining)
        for i, (dropped, terms) in enumerate(steps)
    ]
    assert_rows(regression.myopia_stepwise(spark, any_data_dir), expected_steps)

    expected_table, prev_terms = [], None
    for ordinal, (model, terms) in enumerate(
        {
            "full": MODEL_FEATURES["full"],
            "stepwise": remaining,
            "chosen": CHOSEN_MODEL,
        }.items(),
        1,
    ):
        lr_test = (None, None, None)
        if prev_terms:
            dof = len(terms) - len(prev_terms)
            deviance_diff = deviance(prev_terms) - deviance(terms)
            is_nested = set(terms) < set(prev_terms) or set(prev_terms) < set(terms)
            lr_test = (
                dof,
                deviance_diff,
                chi_square_sf(abs(deviance_diff), abs(dof)) if is_nested else None,
            )
        expected_table.append(
            (
                ordinal,
                model,
                len(exams) - len(terms) - 1,
                deviance(terms),
                deviance([]),
                aic(terms),
                *lr_test,
            )
        )
        prev_terms = terms
    assert_rows(
        regression.myopia_deviance_table(spark, any_data_dir),
        expected_table,
        abs_tol=1e-8,
    )


def test_calibration_by_decile(spark, any_data_dir, exams):
    p = probabilities(exams, exams)["logistic"]
    bin_edges = np.sort(p)[[(len(p) - 1) * k // 10 for k in range(1, 10)]]
    deciles = (
        exams.assign(p=p)
        .groupby(1 + (bin_edges < p[:, None]).sum(axis=1))
        .agg(n=("y", "size"), o=("y", "sum"), e=("p", "sum"))
    )
    statistic = (
        (deciles.o - deciles.e) ** 2 * (1 / deciles.e + 1 / (deciles.n - deciles.e))
    ).sum()
    expected = columns_to_rows(
        deciles.index,
        deciles.n,
        deciles.o.astype(int),
        deciles.e,
        statistic,
        8,
        chi_square_sf(statistic, 8),
    )
    assert_rows(
        regression.myopia_hosmer_lemeshow(spark, any_data_dir),
        expected,
        rel=1e-7,
        abs_tol=1e-9,
    )


def test_leverage_and_influence(spark, any_data_dir, exams):
    _, covariance, p, deviance = brute_force.logistic(exams[CHOSEN_MODEL], exams.y)
    x = brute_force.add_intercept(exams[CHOSEN_MODEL])
    y = exams.y.to_numpy()
    n = len(exams)
    w = p * (1 - p)
    h = w * ((x @ covariance) * x).sum(axis=1)
    cooks_distance = (y - p) ** 2 / w * h / (5 * (1 - h) ** 2)
    assert_rows(
        regression.myopia_leverage_cooks(spark, any_data_dir),
        columns_to_rows(
            exams.row_no, p, h, cooks_distance, h > 10 / n, cooks_distance > 1
        ),
        rel=1e-7,
    )

    d = np.sign(y - p) * np.sqrt(-2 * np.where(y == 1, np.log(p), np.log1p(-p)))
    s = np.sqrt((deviance - d**2 / (1 - h)) / (n - 6))
    studentized_residuals = np.sign(d) * np.sqrt(
        d**2 + h * (y - p) ** 2 / (w * (1 - h))
    )
    dffits = d * np.sqrt(h) / (s * (1 - h))
    cov_ratio = (s**2 * (n - 5) / deviance) ** 5 / (1 - h)
    dfbetas = (
        (x @ covariance)
        * (np.sqrt(w) * d / ((1 - h) * s))[:, None]
        / np.sqrt(np.diag(covariance))
    )
    is_influential = (
        (abs(dfbetas) > 1).any(axis=1)
        | (abs(dffits) > 3 * np.sqrt(5 / (n - 5)))
        | (abs(1 - cov_ratio) > 15 / (n - 5))
    )
    is_influential |= (h > 15 / n) | (cooks_distance > f_quantile(0.5, 5, n - 5))
    expected = columns_to_rows(
        exams.row_no,
        studentized_residuals,
        dffits,
        cov_ratio,
        *dfbetas.T,
        is_influential,
    )
    assert_rows(
        regression.myopia_influence(spark, any_data_dir),
        expected,
        rel=1e-7,
        abs_tol=1e-9,
    )


def test_confusion_report_and_roc_curves(spark, any_data_dir, exams):
    confusion_matrices, roc_points = [], []
    for model, p in probabilities(exams, exams).items():
        confusion_matrices.append((model, *brute_force.confusion(exams.y, p >= 0.5)))
        auc = brute_force.auc(exams.y, p)
        for threshold, row_no in exams.groupby(p).row_no.min().items():
            tpr_tnr = float((p[exams.y == 1] >= threshold).mean()), float(
                (p[exams.y == 0] < threshold).mean()
            )
            roc_points.append((model, row_no, threshold, *tpr_tnr, auc))
    assert_rows(
        classifiers.myopia_confusion_report(spark, any_data_dir).select(
            "model", "tp", "fp", "fn", "tn"
        ),
        confusion_matrices,
    )
    assert_rows(
        classifiers.myopia_roc_curves(spark, any_data_dir), roc_points, rel=1e-7
    )


def test_holdout_models_are_fitted_on_training_split_only(
    spark, any_data_dir, exams, tmp_path
):
    scored_pdf = (
        classifiers.myopia_holdout_scores(spark, any_data_dir)
        .toPandas()
        .set_index("row_no")
        .loc[exams.row_no]
    )
    train_mask = (scored_pdf.split_name == "train").to_numpy()
    train_pdf = exams[train_mask]
    test_pdf = exams[~train_mask]
    assert train_pdf.y.value_counts().to_dict() == {
        y: math.ceil(7 * n / 10) for y, n in exams.y.value_counts().items()
    }
    for model, p in zip(
        ("logistic", "bayes"), probabilities(train_pdf, exams).values()
    ):
        assert scored_pdf[f"p_{model}"].to_numpy() == pytest.approx(p)
        assert ((scored_pdf[f"pred_{model}"] == "Si") == (p >= 0.5)).all()

    comparison_df = study.myopia_model_study(spark, any_data_dir, str(tmp_path))
    expected = [
        (
            model_name,
            len(train_pdf),
            len(test_pdf),
            int(test_pdf.y.sum()),
            *brute_force.confusion(test_pdf.y, p >= 0.5),
            brute_force.auc(test_pdf.y, p),
        )
        for model_name, p in probabilities(train_pdf, test_pdf).items()
    ]
    assert_rows(
        comparison_df.drop("sensitivity", "specificity", "accuracy", "kappa"), expected
    )
    assert set(pd.read_parquet(tmp_path / "coefficients").n_rows) == {len(train_pdf)}
    assert all(
        len(pd.read_parquet(tmp_path / name))
        for name in ("calibration", "influential_rows", "roc_curves", "deviances")
    )


@pytest.mark.parametrize(
    "job",
    [
        regression.myopia_logistic_fit,
        regression.myopia_stepwise,
        regression.myopia_deviance_table,
        regression.myopia_variance_inflation,
        regression.myopia_hosmer_lemeshow,
        regression.myopia_leverage_cooks,
        regression.myopia_influence,
        classifiers.myopia_naive_bayes,
        classifiers.myopia_confusion_report,
        classifiers.myopia_roc_curves,
        study.myopia_model_study,
    ],
    ids=lambda job: job.__name__,
)
def test_single_class_input_returns_empty_result_with_same_schema(
    spark, small_data_dir, tmp_path, job
):
    write_table(
        tmp_path,
        EYE_EXAMS,
        [{**exam, "mio": "No"} for exam in read_records(small_data_dir, EYE_EXAMS)],
    )
    result_df = job(spark, str(tmp_path))
    assert result_df.count() == 0
    assert result_df.dtypes == job(spark, small_data_dir).dtypes


def test_satisfaction_logistic_regression(spark, any_data_dir):
    columns, rows = run_sql(CLEAN_RESPONSES, any_data_dir)
    responses = pd.DataFrame(rows, columns=[name for name, _ in columns]).dropna()
    for factor, levels in satisfaction.FACTOR_LEVELS.items():
        responses = responses[responses[factor].isin(levels)]
    x = pd.get_dummies(
        responses[[*RATINGS, *satisfaction.FACTOR_LEVELS]],
        prefix_sep="=",
        drop_first=True,
    )
    beta, covariance, _, _ = brute_force.logistic(x, responses.satisfaction_bin)
    expected = columns_to_rows(
        ["intercept", *x.columns],
        beta,
        np.sqrt(np.diag(covariance)),
        np.exp(beta),
        len(x),
    )
    assert_rows(
        satisfaction.satisfaction_logistic_fit(spark, any_data_dir), expected, rel=1e-7
    )


def test_body_fat_linear_regression(spark, any_data_dir, tmp_path):
    patients = replace_inf_with_nan(read(any_data_dir, "body_measures"))
    complete_cases = patients.dropna()
    x = brute_force.add_intercept(complete_cases[body.PREDICTORS])
    n = len(complete_cases)
    beta, (rss,), _, _ = np.linalg.lstsq(x, complete_cases.grc)
    mse = rss / (n - 9)
    tss = complete_cases.grc.var() * (n - 1)
    std_errors = np.sqrt(mse * np.diag(np.linalg.inv(x.T @ x)))
    fit_stats = (
        n,
        1 - rss / tss,
        1 - mse / complete_cases.grc.var(),
        mse**0.5,
        (tss - rss) / 8 / mse,
    )
    expected = columns_to_rows(
        ["intercept", *body.PREDICTORS], beta, std_errors, beta / std_errors, *fit_stats
    )
    assert_rows(
        body.body_fat_study(spark, any_data_dir, str(tmp_path)).drop(
            "p_value", "f_p_value"
        ),
        expected,
        rel=1e-7,
    )
    assert len(pd.read_parquet(tmp_path / "incomplete_rows")) == len(patients) - n


def test_approx_quartiles_are_within_rank_error(spark, any_data_dir):
    patients = replace_inf_with_nan(read(any_data_dir, "body_measures"))
    rows = body.body_quartiles_approx(spark, any_data_dir).collect()
    assert {row.variable for row in rows} == set(body.MEASURES)
    for row in rows:
        values = patients[row.variable].dropna()
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert all(
            is_near_quantile(q, values, p, 0.001)
            for q, p in zip((row.q1, row.median, row.q3), (0.25, 0.5, 0.75))
        )


def test_approx_imputation_and_age_groups_are_within_rank_error(spark, any_data_dir):
    raw_pdf = replace_inf_with_nan(read(any_data_dir, "shoppers"))
    imputed_pdf = preparation.shopper_fill_approx(spark, any_data_dir).toPandas()
    assert len(imputed_pdf) == len(raw_pdf)
    assert sorted(imputed_pdf.review_rating[~imputed_pdf.was_missing]) == sorted(
        raw_pdf.review_rating.dropna()
    )
    for category, group in imputed_pdf[imputed_pdf.was_missing].groupby(
        "category", dropna=False
    ):
        (fill_value,), observed = (
            group.review_rating.unique(),
            raw_pdf.review_rating[raw_pdf.category == category].dropna(),
        )
        assert (
            is_near_quantile(fill_value, observed, 0.5, 0.01)
            if len(observed)
            else math.isnan(fill_value)
        )
    max_age_by_group = imputed_pdf.groupby("age_group").age.max()
    assert all(
        is_near_quantile(max_age_by_group[g], raw_pdf.age.dropna(), p, 0.01)
        for g, p in zip(preparation.AGE_GROUPS, (0.25, 0.5, 0.75))
    )


def test_approx_distinct_counts_are_within_five_percent(spark, any_data_dir):
    tables = {
        name: read(any_data_dir, name)
        for name in ("case_register", "members", "enrolments")
    }
    rows = checks.distinct_counts_approx(spark, any_data_dir).collect()
    assert len(rows) == sum(len(table.columns) for table in tables.values())
    for row in rows:
        values = tables[row.table_name][row.column_name]
        assert row.n_filled == values.count()
        assert abs(row.approx_distinct - values.nunique()) <= max(
            2, 0.05 * values.nunique()
        )


def test_approx_frequent_values_include_heavy_hitters_and_exclude_rare_values(
    spark, any_data_dir
):
    result_pdf = checks.frequent_values_approx(spark, any_data_dir).toPandas()
    assert result_pdf.source_name.nunique() == 4
    for source, group in result_pdf.groupby("source_name"):
        table_name, column_name = source.split(".")
        counts = read(any_data_dir, table_name)[column_name].value_counts()
        n = counts.sum()
        assert (
            set(counts.index[counts >= 0.01 * n])
            <= set(group.value_text)
            <= set(counts.index[counts >= 0.005 * n])
        )
        assert (
            abs(counts[group.value_text].to_numpy() - group.approx_count) <= 0.005 * n
        ).all() and set(group.n_filled) == {n}


def test_shopper_prepare_writes_csv_and_reports(spark, small_data_dir, tmp_path):
    prepared_df = preparation.shopper_prepare(spark, small_data_dir, str(tmp_path))
    assert (
        sum(
            len(pd.read_csv(part)) for part in (tmp_path / "shoppers_csv").glob("*.csv")
        )
        == prepared_df.count()
    )
    null_counts = (
        pd.read_parquet(tmp_path / "null_counts")
        .set_index(["column_name", "filling"])
        .n_missing["review_rating"]
    )
    assert (
        null_counts["after"]
        < null_counts["before"]
        == read(small_data_dir, "shoppers").review_rating.isna().sum()
    )
    assert len(pd.read_parquet(tmp_path / "promo_redundancy")) == 1


def test_holdout_report_evaluates_test_split_against_no_information_rate(
    spark, any_data_dir
):
    scored_pdf = classifiers.myopia_holdout_scores(spark, any_data_dir).toPandas()
    report = {
        row.model: row
        for row in classifiers.myopia_holdout_report(spark, any_data_dir).collect()
    }
    test_pdf = scored_pdf[scored_pdf.split_name == "test"]
    n = len(test_pdf)
    baseline_rate = test_pdf.mio.value_counts(normalize=True).max()
    for model, predicted in (
        ("logistic", test_pdf.pred_logistic),
        ("naive_bayes", test_pdf.pred_bayes),
    ):
        tp, fp, fn, tn = brute_force.confusion(
            (test_pdf.mio == "Si").astype(int), predicted == "Si"
        )
        assert report[model][1:8] == (len(scored_pdf) - n, n, tp + fn, tp, fp, fn, tn)
        log_pmf = (
            math.log(math.comb(n, k))
            + k * math.log(baseline_rate)
            + (n - k) * math.log1p(-baseline_rate)
            for k in range(n + 1)
        )
        assert report[model].accuracy_p == pytest.approx(
            sum(map(math.exp, list(log_pmf)[tp + tn :])), abs=1e-9
        )


def test_approx_auc_is_within_error_bound(spark, any_data_dir):
    raw_pdf = pd.DataFrame(read_records(any_data_dir, EYE_EXAMS))
    expected = []
    for measure in MEASURES:
        valid_pdf = raw_pdf[
            raw_pdf.mio.isin(["Si", "No"]) & np.isfinite(raw_pdf[measure])
        ]
        is_myopic = (valid_pdf.mio == "Si").astype(int)
        auc = float(brute_force.auc(is_myopic, valid_pdf[measure]))
        expected.append(
            (measure, int(is_myopic.sum()), int((1 - is_myopic).sum()), auc)
        )
    assert_rows(
        classifiers.myopia_auc_approx(spark, any_data_dir), expected, abs_tol=0.002
    )


def test_body_fat_is_estimated_for_rows_with_complete_predictors(
    spark, any_data_dir, tmp_path
):
    patients = pd.DataFrame(read_records(any_data_dir, BODY_MEASURES)).replace(
        [np.inf, -np.inf], np.nan
    )
    patients = patients.set_index("row_no").sort_index()
    complete_cases = patients.dropna()
    beta = np.linalg.lstsq(
        brute_force.add_intercept(complete_cases[body.PREDICTORS]), complete_cases.grc
    )[0]
    estimates = brute_force.add_intercept(patients[body.PREDICTORS]) @ beta

    result_pdf = (
        body.body_fat_estimates(spark, any_data_dir, str(tmp_path))
        .toPandas()
        .set_index("row_no")
        .sort_index()
    )
    assert list(result_pdf.grc_estimate) == pytest.approx(list(estimates), nan_ok=True)
    assert result_pdf.grc.equals(patients.grc) and list(
        result_pdf.index[result_pdf.in_fit]
    ) == list(complete_cases.index)
    residual_summary = pd.read_parquet(tmp_path / "residuals")[
        ["min_value", "q1", "median", "q3", "max_value"]
    ]
    assert list(residual_summary.values[0]) == pytest.approx(
        list((patients.grc - estimates).quantile([0, 0.25, 0.5, 0.75, 1]))
    )
