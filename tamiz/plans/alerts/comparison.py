"""Alert model selection: hyperparameter tuning, boosted trees versus ridge, and feature selection."""

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tamiz.functions.sql import array_literal, with_columns, literal, aliased_columns
from tamiz.models.boosting import (
    BoostedClassifier,
    BoostingParams,
    fit_boosted_classifier,
    grid_search_cv,
)
from tamiz.models.evaluation import classification_metrics
from tamiz.models.patterns import COUNT_COL, deduplicate_with_counts
from tamiz.models.screening import (
    compare_families,
    forward_selection,
    with_indicator_vectors,
    build_candidate_estimators,
)
from tamiz.models.split import with_balanced_weights
from tamiz.operators.features import get_distinct_levels
from tamiz.operators.joins import lookup
from tamiz.plans.alerts.ridge import fit_alert_model
from tamiz.plans.alerts.training_data import (
    FEATURES,
    FOLDS,
    SEED,
    alert_model_table,
    split_labelled,
)
from tamiz.plans.cases.encoding import (
    NUMERIC_FEATURES,
    TARGET,
    indicator_array_expr,
    read_encoded_cases,
)
from tamiz.plans.tables import CASE_REGISTER, CASE_RULES
from tamiz.runtime import checkpoint, run_concurrently, create_small_df
from tamiz.sources.outputs import JobOutput
from tamiz.sources.paths import CandidatePaths

# Hyperparameter grid: learning rate, number of trees, and maximum leaves per tree.
GRID = [BoostingParams(*params) for params in product((0.05, 0.1), (50, 100), (10, 20))]
DEFAULT_BOOSTING_PARAMS = BoostingParams(learning_rate=0.1, n_trees=100, max_leaves=10)

_TRAIN = "split_name = 'train'"
_TEST = "split_name = 'test'"

_TUNED_SCHEMA = (
    f"case_id bigint, {TARGET} int, split_name string, learning_rate double, n_trees int, max_leaves int,"
    " probability double, alert boolean"
)
_SELECTION_SCHEMA = (
    "ordinal int, feature string, correlation double, variance_explained double, best_family string,"
    " auc_all_features double, auc_chosen_features double"
)


def train_alert_model(
    cases: DataFrame,
    param_grid: Sequence[BoostingParams],
    model_path: str | None = None,
    split_df: DataFrame | None = None,
) -> DataFrame:
    """Tune boosted trees for recall on the training set, and evaluate the best model once on the test set.

    The best model is saved if ``model_path`` is provided and the training set is not empty. Pass a precomputed
    ``split_labelled(cases)`` as ``split_df`` to reuse it.
    """
    deduplicated = _merge_duplicate_split_rows(
        split_labelled(cases) if split_df is None else split_df
    )
    sizes = _count_split_sizes(deduplicated)
    search = grid_search_cv(
        deduplicated.filter(_TRAIN), TARGET, FEATURES, param_grid, FOLDS, SEED
    )
    if search.model and model_path:
        search.model.save(model_path)
    test_metrics = _compute_test_metrics(
        _score_with_boosted_trees(search.model, deduplicated.filter(_TEST))
    )
    rows = [
        (index, *params, sizes.n_train, sizes.n_test, recall, params == search.best)
        + (
            tuple(test_metrics)
            if params == search.best
            else (None,) * len(test_metrics)
        )
        for index, (params, recall) in enumerate(search.recalls.items(), 1)
    ]
    schema = (
        "setting int, learning_rate double, n_trees int, max_leaves int, n_train bigint, n_test bigint,"
        " cv_recall double, is_best boolean, tp bigint, fp bigint, fn bigint, tn bigint, test_recall double,"
        " test_f1 double"
    )
    return create_small_df(cases.sparkSession, rows, schema)


def choose_alert_model(cases: DataFrame, params: BoostingParams) -> DataFrame:
    """Fit ridge and boosted trees on one split and select by test recall, then F1. Ties go to the simpler ridge."""
    deduplicated = _merge_duplicate_split_rows(split_labelled(cases))
    sizes = _count_split_sizes(deduplicated)
    train = deduplicated.filter(_TRAIN)
    test = deduplicated.filter(_TEST)
    boosted_model = (
        fit_boosted_classifier(train, TARGET, FEATURES, params, SEED)
        if sizes.n_train
        else None
    )
    test_metrics = {
        "ridge": _compute_test_metrics(
            with_columns(test, predicted=f"{fit_alert_model(train).score()} > 0")
        ),
        "boosted": _compute_test_metrics(
            _score_with_boosted_trees(boosted_model, test)
        ),
    }
    best_name = max(
        test_metrics,
        key=lambda name: (
            test_metrics[name].sensitivity or 0.0,
            test_metrics[name].f1 or 0.0,
        ),
    )
    rows = [
        (name, *sizes, metrics.tp + metrics.fn, *metrics, name == best_name)
        for name, metrics in test_metrics.items()
    ]
    schema = (
        "model string, n_train bigint, n_test bigint, n_test_positive bigint, tp bigint, fp bigint, fn bigint,"
        " tn bigint, recall double, f1 double, chosen boolean"
    )
    return create_small_df(cases.sparkSession, rows, schema)


def alert_boosted_tuning(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate class-balanced boosted trees over eight parameter sets, with test metrics for the best one.

    The best model is saved to the output directory, where ``alert_tuned_scores`` can reuse it.
    """
    output, cases = _prepare_tuning_run(spark, data_dir, output_dir)
    return _run_tuning_stage(cases, output).drop("model_path")


def alert_tuned_scores(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Tune boosted trees, save the best model and its parameters, and score every case with the reloaded model.

    Writes the best parameters with their test recall and F1. A model tuned by an earlier run in the same ``output_dir``
    is reused. Returns an empty DataFrame if either class has too few training cases for five folds.
    """
    output, cases = _prepare_tuning_run(spark, data_dir, output_dir)
    split_df = split_labelled(cases)
    if (
        min(
            split_df.filter(_TRAIN)
            .selectExpr(f"count_if({TARGET} = 0)", f"count_if({TARGET} = 1)")
            .first()
        )
        < FOLDS
    ):
        return create_small_df(spark, [], _TUNED_SCHEMA)
    result_cols = [*BoostingParams._fields, "test_recall", "test_f1", "model_path"]
    best_result = output.write(
        "kept_setting",
        _run_tuning_stage(cases, output, split_df)
        .filter("is_best")
        .select(*result_cols),
    ).first()
    all_cases = split_df.unionByName(
        cases.filter(f"{TARGET} IS NULL"), allowMissingColumns=True
    )
    param_cols = aliased_columns(
        {name: literal(best_result[name]) for name in BoostingParams._fields}
    )
    scored = _score_distinct_features(
        BoostedClassifier.load(best_result.model_path), all_cases
    )
    return scored.select(
        "case_id",
        TARGET,
        "split_name",
        *param_cols,
        "probability",
        *aliased_columns(alert="predicted"),
    )


def alert_model_choice(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Compare ridge and boosted trees on the same test set, and select the one with higher recall."""
    return choose_alert_model(
        alert_model_table(spark, data_dir), DEFAULT_BOOSTING_PARAMS
    )


def alert_boosted_scores(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Train boosted trees on all labelled cases, save the model, and score every case with the reloaded model."""
    output = JobOutput(spark, "alert_boosted_scores", output_dir)
    cases = output.write("features", alert_model_table(spark, data_dir))
    model_path = output.next_version("models")
    fit_boosted_classifier(cases, TARGET, FEATURES, DEFAULT_BOOSTING_PARAMS, SEED).save(
        model_path
    )
    scored = _score_distinct_features(BoostedClassifier.load(model_path), cases)
    return scored.selectExpr("case_id", TARGET, "probability", "predicted AS alert")


def alert_feature_selection(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Compare five classifier families on all encoded features, and select the 15 most predictive features.

    Both steps use only the training set. The families are trained on four folds and validated on the fifth, and the
    results are written to ``families``. Returns the features in selection order. Each row also has the best family and
    its test AUC with all features and with the selected ones. Returns an empty DataFrame unless the four training
    folds contain both classes.
    """
    output = JobOutput(spark, "alert_feature_selection", output_dir)
    split_df = split_labelled(read_encoded_cases(spark, data_dir))
    if len(get_distinct_levels(split_df.filter("fold > 1"), TARGET)) < 2:
        return create_small_df(spark, [], _SELECTION_SCHEMA)
    cases = checkpoint(
        _assemble_all_features(with_balanced_weights(split_df, TARGET, among=_TRAIN))
    )
    estimators = build_candidate_estimators(TARGET, "class_weight", SEED)
    selection_tasks = {
        "features": partial(
            forward_selection, cases.filter(_TRAIN), TARGET, "values", len(FEATURES)
        ),
        "families": partial(
            compare_families,
            estimators,
            cases.filter("fold > 1"),
            cases.filter("fold = 1"),
            TARGET,
        ),
    }
    selection_steps, family_metrics = run_concurrently(spark, selection_tasks).values()
    best_family = max(
        sorted(output.write("families", family_metrics).collect()),
        key=lambda row: row.auc or 0.0,
    ).model
    if not selection_steps:
        return create_small_df(spark, [], _SELECTION_SCHEMA)

    def compute_test_auc(features_df: DataFrame) -> float | None:
        train = features_df.filter(_TRAIN)
        test = features_df.filter(_TEST)
        return (
            compare_families(
                {best_family: estimators[best_family]}, train, test, TARGET
            )
            .agg(F.max("auc"))
            .first()[0]
        )

    selected_vector = array_to_vector(
        F.array(
            *(
                F.coalesce(F.col("values")[step.feature], F.lit(0.0))
                for step in selection_steps
            )
        )
    )
    refit_tasks = {
        "all": partial(compute_test_auc, cases),
        "chosen": partial(
            compute_test_auc, cases.withColumn("features", selected_vector)
        ),
    }
    auc_scores = run_concurrently(spark, refit_tasks).values()
    rows = [
        (ordinal, *step, best_family, *auc_scores)
        for ordinal, step in enumerate(selection_steps, 1)
    ]
    return output.write(
        "chosen_features", create_small_df(spark, rows, _SELECTION_SCHEMA)
    ).orderBy("ordinal")


def _prepare_tuning_run(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None
) -> tuple[JobOutput, DataFrame]:
    output = JobOutput(spark, "alert_tuning", output_dir).bind_inputs(
        [CASE_REGISTER, CASE_RULES], data_dir
    )
    return output, output.stage("features", partial(alert_model_table, spark, data_dir))


def _run_tuning_stage(
    cases: DataFrame, output: JobOutput, split_df: DataFrame | None = None
) -> DataFrame:
    def tune() -> DataFrame:
        path = output.next_version("models")
        return with_columns(
            train_alert_model(cases, GRID, path, split_df),
            model_path=f"if(is_best, {literal(path)}, NULL)",
        )

    return output.stage("settings", tune)


def _score_with_boosted_trees(
    model: BoostedClassifier | None, cases: DataFrame
) -> DataFrame:
    return model.score(cases) if model else with_columns(cases, predicted="FALSE")


def _score_distinct_features(model: BoostedClassifier, cases: DataFrame) -> DataFrame:
    """Score each distinct feature combination once and join back, as their number is bounded regardless of row count."""
    return lookup(cases, model.score(cases.select(*FEATURES).distinct()), FEATURES)


def _merge_duplicate_split_rows(split_df: DataFrame) -> DataFrame:
    return deduplicate_with_counts(split_df, [*FEATURES, TARGET, "split_name", "fold"])


def _count_split_sizes(deduplicated: DataFrame) -> Row:
    split_conditions = {"n_train": _TRAIN, "n_test": _TEST}
    count_exprs = [
        f"coalesce(sum(if({condition}, {COUNT_COL}, 0)), 0) AS {name}"
        for name, condition in split_conditions.items()
    ]
    return deduplicated.selectExpr(*count_exprs).first()


def _compute_test_metrics(scored: DataFrame) -> Row:
    metrics = classification_metrics(scored, TARGET, "predicted")
    return metrics.select("tp", "fp", "fn", "tn", "sensitivity", "f1").first()


def _assemble_all_features(split_df: DataFrame) -> DataFrame:
    """Assemble numeric and indicator features into a ``values`` map keyed by name and a ``features`` vector."""
    numeric_exprs = {name: f"double(coalesce({name}, 0))" for name in NUMERIC_FEATURES}
    cases = with_columns(
        split_df,
        numeric_exprs,
        names=f"array_except({indicator_array_expr(split_df)}, {array_literal(NUMERIC_FEATURES)})",
    )
    values_expr = (
        f"concat(array({', '.join(NUMERIC_FEATURES)}), array_repeat(1D, size(names)))"
    )
    map_expr = f"map_from_arrays(concat({array_literal(NUMERIC_FEATURES)}, names), {values_expr}) AS `values`"
    features_df = with_indicator_vectors(cases, NUMERIC_FEATURES, "names", among=_TRAIN)
    return features_df.selectExpr(
        map_expr, "features", TARGET, "class_weight", "split_name", "fold"
    )
