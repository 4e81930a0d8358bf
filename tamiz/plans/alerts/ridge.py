"""Production alert pipeline: score the raw case register with a ridge classifier and write the alerts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions.sql import (
    with_columns,
    quote_identifiers,
    literal,
    aliased_columns,
)
from tamiz.models.evaluation import METRICS, confusion_matrix
from tamiz.models.linear import LinearModel, fit_ridge_classifier
from tamiz.models.patterns import deduplicate_with_counts
from tamiz.plans.alerts.training_data import (
    FEATURES,
    alert_model_table,
    build_model_table,
    build_model_table_from_raw,
)
from tamiz.plans.cases.cleaning import clean_cases, read_rules
from tamiz.plans.cases.encoding import (
    TARGET,
    encode_cases,
    indicator_array_expr,
    read_encoded_cases,
)
from tamiz.plans.intake.exports import parse_case_workbooks
from tamiz.plans.tables import CASE_REGISTER, CASE_RULES
from tamiz.runtime import checkpoint, run_concurrently
from tamiz.sources.outputs import JobOutput
from tamiz.sources.paths import CandidatePaths
from tamiz.streaming.feeds import process_available_batches, stream_table
from tamiz.streaming.sinks import AppendTable

ALERT_COLUMNS = {"case_id": "bigint", "score": "double", "suma_violencia": "int"}


def fit_alert_model(cases: DataFrame) -> LinearModel:
    """Fit the ridge classifier on all labelled rows of a model table."""
    return fit_ridge_classifier(
        deduplicate_with_counts(cases, [*FEATURES, TARGET]), TARGET, FEATURES, alpha=1.0
    )


def score_cases(
    cases: DataFrame, model: LinearModel, keep_cols: Sequence[str]
) -> DataFrame:
    """Score a model table, returning ``keep_cols``, ``score`` and an ``alert`` flag for scores above 0."""
    return with_columns(cases, score=model.score()).selectExpr(
        *quote_identifiers(keep_cols), "score", "coalesce(score > 0, FALSE) AS alert"
    )


def alert_ridge_fit(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Fit the ridge classifier on the full register and return its coefficients."""
    return fit_alert_model(alert_model_table(spark, data_dir)).to_table(spark)


def case_alert_run(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Run the cleaning, encoding, training and scoring stages, each reading the previous stage's persisted output.

    A rerun with the same ``output_dir`` resumes after the last completed stage.
    """
    raw = CASE_REGISTER.read(spark, data_dir)
    rules = read_rules(spark, data_dir)
    output = JobOutput(spark, "case_alert_run", output_dir).bind_inputs(
        [CASE_REGISTER, CASE_RULES], data_dir
    )
    cleaned = output.stage("clean_register", lambda: clean_cases(raw, rules))
    features = output.stage(
        "features", lambda: build_model_table(encode_cases(cleaned, rules), rules)
    )
    model = LinearModel.from_table(
        output.stage("model", lambda: fit_alert_model(features).to_table(spark))
    )
    return output.stage(
        "scored_cases", lambda: score_cases(features, model, ["case_id", TARGET])
    )


def alert_bias_audit(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Report false negatives and false positives for each subgroup defined by an indicator.

    Every labelled case is counted under each of its indicators. Each row includes the overall rates for comparison.
    """
    encoded = read_encoded_cases(spark, data_dir).filter(f"{TARGET} IS NOT NULL")
    with_indicators = with_columns(encoded, indicators=indicator_array_expr(encoded))
    cases = checkpoint(
        build_model_table(with_indicators, read_rules(spark, data_dir), ["indicators"])
    )
    scored = score_cases(cases, fit_alert_model(cases), ["indicators", TARGET])
    rate_exprs = {
        "recall": METRICS["sensitivity"],
        "false_alarm_rate": "try_divide(fp, fp + tn)",
    }
    overall_metrics = with_columns(
        confusion_matrix(scored, TARGET, "alert"), rate_exprs
    ).first()
    memberships = scored.selectExpr(
        "explode(indicators) AS indicator_name", TARGET, "alert"
    )
    group_metrics = with_columns(
        confusion_matrix(memberships, TARGET, "alert", ["indicator_name"]),
        rate_exprs,
        f1=METRICS["f1"],
    )
    return group_metrics.select(
        "*",
        *aliased_columns(
            {
                f"overall_{name}": f"double({literal(overall_metrics[name])})"
                for name in rate_exprs
            }
        ),
    )


def workbook_case_alerts(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Score cases from incoming workbooks using the same cleaning, encoding and model as the register."""
    rules = read_rules(spark, data_dir)
    id_cols = ["file_id", "sheet_row"]
    model, workbooks = run_concurrently(
        spark,
        {
            "model": lambda: fit_alert_model(alert_model_table(spark, data_dir)),
            "workbooks": lambda: parse_case_workbooks(spark, data_dir),
        },
    ).values()
    reports = {
        "scored_cases": score_cases(
            build_model_table_from_raw(workbooks.rows, rules, id_cols), model, id_cols
        ),
        "unreadable_files": workbooks.rejects,
    }
    return JobOutput(spark, "workbook_case_alerts", output_dir).write_all(reports)[
        "scored_cases"
    ]


def case_alert_stream(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Append an alert for each incoming raw case that scores above 0.

    The first run in an ``output_dir`` fits and saves the model; later runs load it and process only new files.
    """
    output = JobOutput(spark, "case_alert_stream", output_dir)
    rules = read_rules(spark, data_dir)
    model = LinearModel.from_table(
        output.stage("model", lambda: alert_ridge_fit(spark, data_dir))
    )
    feature_stream = build_model_table_from_raw(
        stream_table(CASE_REGISTER, data_dir, output), rules
    )
    alerts = AppendTable(spark, output.path("alerts"), ALERT_COLUMNS)
    scored = score_cases(feature_stream, model, ["case_id", "suma_violencia"])
    process_available_batches(
        scored,
        lambda batch, batch_id: alerts.append(batch.filter("alert"), batch_id),
        output,
    )
    return alerts.read()
