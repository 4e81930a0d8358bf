import math
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression

from tamiz.models import boosting, evaluation, linear, logistic, newton
from tamiz.models.naive_bayes import naive_bayes
from tamiz.models.patterns import COUNT_COL
from tamiz.models.screening import forward_selection
from tamiz.models.split import with_balanced_weights, stratified_split
from tests import brute_force
from tests.support import INF, NAN, assert_rows, collect_column, create_df

FEATURES = ["a", "b", "noise"]


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(rng.normal(size=(600, 3)), columns=FEATURES)
    pdf["amount"] = 2 * pdf.a - pdf.b + rng.logistic(size=600)
    return pdf.assign(y=(pdf.amount > 0).astype(int), id=range(600))


@pytest.fixture(scope="module")
def rows(spark, sample):
    schema = "a double, b double, noise double, amount double, y int, id bigint"
    return create_df(spark, schema, *sample.itertuples(index=False, name=None))


def assemble_features(df, features=FEATURES):
    return VectorAssembler(inputCols=features, outputCol="features").transform(df)


def test_stratified_split_has_exact_sizes_regardless_of_partitioning(spark):
    df = spark.range(1011).selectExpr(
        "id", "CASE WHEN id < 10 THEN 'ten' WHEN id = 10 THEN 'one' END AS y"
    )
    split = stratified_split(df, "y", "id", 0.7, seed=1, folds=3).collect()
    train_counts = Counter(
        (row.y, row.fold) for row in split if row.split_name == "train"
    )
    fold_sizes = {
        label: sorted(n for (y, _), n in train_counts.items() if y == label)
        for label in ("ten", "one", None)
    }
    assert fold_sizes == {"ten": [2, 2, 3], "one": [1], None: [233, 233, 234]}
    assert (
        0.6
        < np.mean([row.split_name == "train" for row in split if row.id > 700])
        < 0.8
    )
    assert_rows(
        stratified_split(df.repartition(7), "y", "id", 0.7, seed=1, folds=3), split
    )
    assert stratified_split(df, "y", "id", 0.7, seed=2, folds=3).collect() != split


def test_balanced_weights_give_each_class_the_same_total(spark):
    weighted_df = with_balanced_weights(
        create_df(spark, "y int", 0, 0, 0, 1, None), "y"
    )
    assert collect_column(weighted_df, "class_weight") == pytest.approx(
        [2 / 3, 2 / 3, 2 / 3, 2, None]
    )


def test_linear_regression_matches_mllib(spark, rows):
    model = LinearRegression(labelCol="amount", solver="normal").fit(
        assemble_features(rows)
    )
    summary_pdf = linear.linear_summary(
        spark, linear.fit_linear_regression(rows, "amount", FEATURES)
    ).toPandas()
    assert list(summary_pdf.estimate) == pytest.approx(
        [model.intercept, *model.coefficients]
    )
    assert list(summary_pdf.std_error) == pytest.approx(
        np.roll(model.summary.coefficientStandardErrors, 1)
    )
    assert list(summary_pdf.p_value) == pytest.approx(
        np.roll(model.summary.pValues, 1), abs=1e-9
    )
    assert (summary_pdf.r_squared[0], summary_pdf.adj_r_squared[0]) == pytest.approx(
        (model.summary.r2, model.summary.r2adj)
    )


def test_linear_regression_returns_none_for_degenerate_input(rows):
    degenerate_df = rows.selectExpr("*", "0.1D AS flat", "a - 3 * b AS mix")
    assert linear.fit_linear_regression(degenerate_df, "amount", ["a", "flat"]) is None
    assert (
        linear.fit_linear_regression(degenerate_df, "amount", ["a", "b", "mix"]) is None
    )
    assert (
        linear.fit_linear_regression(
            degenerate_df.filter("id < 3"), "amount", ["a", "b"]
        )
        is None
    )
    assert (
        linear.fit_linear_regression(degenerate_df.filter("id < 0"), "amount", ["a"])
        is None
    )


def test_ridge_matches_closed_form_and_round_trips_through_table(spark, rows, sample):
    model = linear.fit_ridge_classifier(
        rows.selectExpr("*", "0.1D AS flat"), "y", [*FEATURES, "flat"]
    )
    assert list(model.coefficients.values()) == pytest.approx(
        [*brute_force.ridge(sample[FEATURES], sample.y), 0], abs=0, rel=1e-9
    )
    assert (
        linear.LinearModel.from_table(model.to_table(spark).repartition(3)).score()
        == model.score()
    )


def test_logistic_regression_matches_mllib(spark, rows):
    model = GeneralizedLinearRegression(labelCol="y", family="binomial", tol=1e-12).fit(
        assemble_features(rows)
    )
    fit = logistic.fit_logistic_regression(rows, "y", FEATURES)
    odds_pdf = logistic.odds_ratios(spark, {"m": fit}).toPandas()
    assert list(np.log(odds_pdf.odds_ratio)) == pytest.approx(
        [model.intercept, *model.coefficients]
    )
    assert list(odds_pdf.std_error) == pytest.approx(
        np.roll(model.summary.coefficientStandardErrors, 1)
    )
    assert list(odds_pdf.p_value) == pytest.approx(
        np.roll(model.summary.pValues, 1), abs=1e-9
    )
    assert (fit.aic, fit.null_deviance) == pytest.approx(
        (model.summary.aic, model.summary.nullDeviance)
    )


@pytest.mark.parametrize("order", ["y", "a"])
def test_logistic_fit_is_stable_with_sorted_partitions_and_large_offsets(
    rows, sample, order
):
    ill_conditioned_df = (
        rows.selectExpr("y", "a", "1e8 + b AS b", "noise * 1e-9 AS noise")
        .repartitionByRange(8, order)
        .checkpoint()
    )
    fit = logistic.fit_logistic_regression(ill_conditioned_df, "y", FEATURES)
    assert fit.coefficients[1:] == pytest.approx(
        brute_force.logistic(sample[FEATURES], sample.y)[0][1:] * [1, 1, 1e9]
    )


def test_logistic_fit_converges_with_extreme_outlier(rows, sample):
    outlier_id = int(sample.id[sample.y == 1].iloc[0])
    fit = logistic.fit_logistic_regression(
        rows.selectExpr("y", f"if(id = {outlier_id}, 1e9, a) AS a"), "y", ["a"]
    )
    inliers_pdf = sample[sample.id != outlier_id]
    assert fit.coefficients == pytest.approx(
        brute_force.logistic(inliers_pdf[["a"]], inliers_pdf.y)[0]
    )


@pytest.mark.parametrize("extreme", [1e11, 1e30])
def test_logistic_fit_with_outlier_is_independent_of_partitioning(
    spark, rows, sample, extreme
):
    union_df = (
        rows.select("y", "a", "b")
        .coalesce(1)
        .union(create_df(spark, "y int, a double, b double", (0, -extreme, 0.5)))
    )
    for df in (union_df, union_df.coalesce(1)):
        fit = logistic.fit_logistic_regression(df, "y", ["a", "b"])
        assert fit.coefficients == pytest.approx(
            brute_force.logistic(sample[["a", "b"]], sample.y)[0]
        )


def test_logistic_fit_raises_on_overflow_or_non_convergence(rows, monkeypatch):
    with pytest.raises(ArithmeticError, match="overflow"):
        logistic.fit_logistic_regression(
            rows.selectExpr("y", "if(id = 0, 1e200, a) AS a"), "y", ["a"]
        )
    monkeypatch.setattr(newton, "_HOPELESS_PASSES", 2)
    with pytest.raises(ArithmeticError, match="not converged"):
        logistic.fit_logistic_regression(rows, "y", FEATURES)


def test_models_without_unique_finite_fit_are_omitted(rows):
    degenerate_df = rows.selectExpr(
        "*", "0.1D AS flat", "a - 3 * b AS mix", "int(y = 1 AND id < 40) AS telltale"
    ).coalesce(1)
    models = {
        "fine": ["a"],
        "flat": ["flat"],
        "mix": ["a", "b", "mix"],
        "apart": ["amount"],
        "partly": ["a", "telltale"],
    }
    assert list(logistic.logistic_regressions(degenerate_df, "y", models)) == ["fine"]
    assert (
        logistic.fit_logistic_regression(degenerate_df.filter("y = 1"), "y", ["a"])
        is None
    )
    assert (
        logistic.fit_logistic_regression(degenerate_df.filter("id < 0"), "y", ["a"])
        is None
    )


def test_backward_selection_drops_factor_dummies_together(rows):
    dummies_df = rows.selectExpr("*", "int(id % 3 = 1) AS f1", "int(id % 3 = 2) AS f2")
    steps = logistic.stepwise_backward(
        dummies_df, "y", {"a": ["a"], "f": ["f1", "f2"], "b": ["b"]}
    )
    assert [(step.dropped, step.fit.features) for step in steps] == [
        (None, ("a", "f1", "f2", "b")),
        ("f", ("a", "b")),
    ]


def test_naive_bayes_skips_unusable_features_and_values(spark):
    schema = "y int, x double, z double, flat double, f string"
    train_rows = [
        (0, 0.0, 0.0, 1.0, "p"),
        (0, 2.0, 9.0, 2.0, "q"),
        (0, 1.0, 4.0, 3.0, "q"),
        (1, 1.0, 1.0, 5.0, "p"),
        (1, 5.0, 2.0, 5.0, "p"),
    ]
    model = naive_bayes(
        create_df(spark, schema, *train_rows),
        "y",
        ["x", "z", "flat"],
        {"f": ["p", "q"]},
    )
    test_df = create_df(
        spark,
        schema,
        (0, NAN, INF, 5.0, "odd"),
        (0, None, None, None, "q"),
        (0, 1e308, -1e308, None, None),
    )
    prior, unseen, extreme = collect_column(
        test_df.selectExpr(f"{model.probability()} AS p"), "p"
    )
    assert (prior, unseen) == pytest.approx(
        (0.4, 0.4 * 0.001 / (0.4 * 0.001 + 0.6 * 2 / 3))
    )
    assert not math.isnan(extreme)
    assert (
        naive_bayes(create_df(spark, schema, *train_rows[:3]), "y", ["x"], {}) is None
    )


def test_metrics_match_known_confusion_matrix(spark):
    counts_df = create_df(
        spark,
        f"y int, alarm boolean, {COUNT_COL} int",
        (1, True, 13),
        (0, True, 8),
        (1, False, 6),
        (0, False, 20),
    )
    actual = evaluation.with_significance(
        evaluation.classification_metrics(counts_df, "y", "alarm")
    ).first()
    chance_agreement = (21 * 19 + 26 * 28) / 47**2
    binomial_p_value = sum(
        math.comb(47, k) * (28 / 47) ** k * (19 / 47) ** (47 - k) for k in range(33, 48)
    )
    assert (actual.sensitivity, actual.f1, actual.npv) == pytest.approx(
        (13 / 19, 0.65, 20 / 26)
    )
    assert actual.kappa == pytest.approx(
        (33 / 47 - chance_agreement) / (1 - chance_agreement)
    )
    assert (actual.mcnemar_p, actual.accuracy_p) == pytest.approx(
        (math.erfc(math.sqrt(1 / 28)), binomial_p_value)
    )


def test_metrics_are_null_when_denominator_is_zero(spark):
    metrics_df = evaluation.classification_metrics(
        create_df(spark, "y int, alarm boolean", (0, False)), "y", "alarm"
    )
    actual = evaluation.with_significance(metrics_df).first()
    assert (
        actual.sensitivity,
        actual.kappa,
        actual.f1,
        actual.mcnemar_p,
        actual.accuracy_high,
    ) == (None, None, None, None, 1)


def test_roc_curve_and_auc_give_ties_half_weight(rows, sample, as_if_large):
    scored_df = rows.selectExpr("y", "rint(a * 3) AS s")
    scores = np.rint(sample.a * 3)
    expected_auc = BinaryClassificationEvaluator(
        rawPredictionCol="s", labelCol="y", numBins=0
    ).evaluate(scored_df.selectExpr("y", "s + 0 AS s"))
    assert_rows(
        evaluation.auc(scored_df, "y", "s"),
        [(int(sample.y.sum()), int((1 - sample.y).sum()), expected_auc)],
    )
    expected_points = [
        (
            float(t),
            float((scores[sample.y == 1] >= t).mean()),
            float((scores[sample.y == 0] < t).mean()),
            expected_auc,
        )
        for t in set(scores)
    ]
    assert_rows(evaluation.roc_curve(scored_df, "y", "s", []), expected_points)


@pytest.mark.parametrize(
    "value", ["randn(1) + y", "rint(randn(1) + y)", "exp(40 * (randn(1) - y))"]
)
def test_approx_auc_is_within_error_bound(spark, value):
    scored_df = (
        spark.range(60_000)
        .selectExpr("int(id % 9 = 0) AS y")
        .selectExpr("y", f"{value} AS s")
        .checkpoint()
    )
    assert_rows(
        evaluation.approx_auc(scored_df, "y", "s"),
        evaluation.auc(scored_df, "y", "s").collect(),
        abs_tol=0.002,
    )


@pytest.fixture(scope="module")
def interaction(spark):
    """Return imbalanced data whose label depends on a two-feature interaction that a decision stump cannot learn."""
    features_df = spark.range(3000).selectExpr(
        "id", "int(id % 3 = 0) AS p", "int(id % 5 = 0) AS q", "int(id % 7) AS other"
    )
    return features_df.selectExpr(
        "*", "int(p != q AND id % 2 = 0) AS y", "int(id DIV 1500) + 1 AS fold"
    )


def test_boosted_model_truncation_and_save_load_round_trip(interaction, tmp_path):
    def fit(n_trees):
        return boosting.fit_boosted_classifier(
            interaction,
            "y",
            ["p", "q", "other"],
            boosting.BoostingParams(0.1, n_trees, 10),
            1,
        )

    full_model = fit(6)
    assert all((tree.numNodes + 1) // 2 <= 10 for tree in full_model.trees.trees)
    assert_rows(
        full_model.first_trees(3).score(interaction),
        fit(3).score(interaction).collect(),
    )
    full_model.save(str(tmp_path / "model"))
    assert_rows(
        boosting.BoostedClassifier.load(str(tmp_path / "model")).score(interaction),
        full_model.score(interaction).collect(),
    )


def test_boosting_finds_feature_despite_skewed_row_weights(spark):
    """MLlib samples rows to find split thresholds for continuous features and attributes any missing weight to zeros."""
    weighted_df = spark.range(22_000).selectExpr(
        "id AS other", "int(id % 2) AS p", "int(id % 2) AS y"
    )
    weighted_df = weighted_df.selectExpr(
        "*", f"if(other = 1, 10000000L, 1L) AS {COUNT_COL}"
    )
    for seed in range(4):
        model = boosting.fit_boosted_classifier(
            weighted_df, "y", ["p", "other"], boosting.BoostingParams(0.1, 1, 2), seed
        )
        assert model.score(weighted_df).filter("int(predicted) != y").count() == 0


def test_boosting_training_set_has_few_partitions_and_only_required_columns(spark):
    def build_training_df(n_rows):
        df = spark.range(n_rows).selectExpr(
            "id AS other", "int(id % 3) AS p", "int(id % 2) AS y"
        )
        return boosting._build_training_set(df, "y", ["p", "other"]).rows

    medium_df = build_training_df(60_000)
    large_df = build_training_df(210_000)
    assert medium_df.columns == ["y", "_weight", "_features"]
    assert [
        (df.count(), df.rdd.getNumPartitions()) for df in (medium_df, large_df)
    ] == [(60_000, 1), (210_000, 3)]


def test_grid_search_selects_params_that_learn_the_interaction(interaction):
    grid = [
        boosting.BoostingParams(0.1, n_trees, leaves)
        for n_trees in (2, 3)
        for leaves in (2, 4)
    ]
    search = boosting.grid_search_cv(
        interaction, "y", ["p", "q", "other"], grid, folds=2, seed=1
    )
    assert (
        search.best == grid[1]
        and search.recalls[grid[1]] == 1
        and search.recalls[grid[0]] < 0.9
    )
    assert search.model.trees.getNumTrees == 2


def test_forward_selection_skips_duplicate_and_constant_features(rows, sample):
    candidates_df = rows.selectExpr(
        "y", "map('flat', 1D, 'noise', noise, 'a', a, 'copy', a, 'b', b) AS known"
    ).coalesce(1)
    steps = forward_selection(candidates_df, "y", "known", 5)
    assert [step.feature for step in steps] == ["a", "b", "noise"]
    assert [step.correlation for step in steps] == pytest.approx(
        list(sample[FEATURES].corrwith(sample.y))
    )
    rss = np.linalg.lstsq(brute_force.add_intercept(sample[FEATURES]), sample.y)[1][0]
    assert sum(step.gain for step in steps) == pytest.approx(
        1 - rss / len(sample) / sample.y.var(ddof=0)
    )


def test_backward_selection_refits_only_removal_candidates(spark, sample, monkeypatch):
    rng = np.random.default_rng(8)
    features = ["a", "b", "u", "v", "w"]
    pdf = sample.assign(**{name: rng.normal(size=len(sample)) for name in "uvw"})[
        [*features, "y"]
    ]
    schema = ", ".join(f"{name} double" for name in features) + ", y int"
    df = create_df(spark, schema, *pdf.itertuples(index=False, name=None)).coalesce(2)
    subsets = [
        subset
        for size in range(len(features) + 1)
        for subset in combinations(features, size)
    ]
    fits = logistic.logistic_regressions(
        df, "y", {",".join(subset): subset for subset in subsets}
    )
    aic = {fit.features: fit.aic for fit in fits.values()}
    expected = [tuple(features)]
    while (
        aic[best := min(combinations(expected[-1], len(expected[-1]) - 1), key=aic.get)]
        < aic[expected[-1]]
    ):
        expected.append(best)

    fit_counts = Counter()
    original_regressions = logistic.logistic_regressions

    def spy_regressions(rows, label, models, parent=None):
        fit_counts.update(models.keys())
        return original_regressions(rows, label, models, parent)

    monkeypatch.setattr(logistic, "logistic_regressions", spy_regressions)
    steps = logistic.stepwise_backward(df, "y", {name: [name] for name in features})
    assert [step.terms for step in steps] == expected and len(steps) > 1
    assert fit_counts["a"] == fit_counts["b"] == 1
