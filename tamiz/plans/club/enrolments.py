"""Enrolment inserts and updates. Every insert is audited, and a confirmation can't be reverted."""

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions.sql import with_columns, literal, aliased_columns
from tamiz.operators.changes import (
    audit_inserts,
    refused_inserts,
    find_transition_violations,
    update_guarded,
    drop_rejected_statements,
)
from tamiz.operators.joins import skew_aware_join
from tamiz.operators.replay import ReplayResult, replay_statements
from tamiz.operators.reshape import union_with_labels, union_all
from tamiz.operators.selection import select_columns
from tamiz.plans.club.requests import (
    INSERT_ENROLMENT,
    UPDATE_ENROLMENT,
    filter_by_kind,
    get_distinct_requests,
)
from tamiz.plans.tables import CLUB_REQUESTS, ENROLMENTS
from tamiz.runtime import checkpoint, run_concurrently
from tamiz.sources.catalog import append_table
from tamiz.sources.outputs import JobOutput
from tamiz.sources.paths import CandidatePaths, compute_fingerprint
from tamiz.streaming.audit import audit_stream
from tamiz.streaming.feeds import (
    process_available_batches,
    deduplicate_stream,
    stream_table,
)
from tamiz.streaming.sinks import AppendTable, RunningTotalsTable

KEYS = ("dni_socio", "cod_clase", "nro_sesion")
STATE = "estado"
LOCKED_STATE = "Confirmada"

# Action label recorded in the audit log for an insert.
INSERT_ACTION = "Nueva Inscripción"
AUDIT_COLUMNS = {
    "log_id": "bigint",
    **{name: ENROLMENTS.columns[name] for name in KEYS},
    "usuario_accion": "string",
    "fecha_accion": "timestamp_ntz",
    "accion": "string",
}


def get_enrolment_requests(log: DataFrame, kind: str) -> DataFrame:
    """Return deduplicated insert or update requests, with columns renamed to match the enrolments table."""
    cols = ["statement_id", "requested_at", "db_login", *ENROLMENTS.columns]
    return with_columns(
        get_distinct_requests(log.withColumnRenamed("dni", "dni_socio"), kind, cols),
        last_request_id="request_id",
    )


def replay_enrolments(
    enrolments: DataFrame, log: DataFrame
) -> tuple[ReplayResult, DataFrame]:
    """Replay the log's inserts and updates. Returns the result and each request's ``outcome`` and ``reason``."""
    inserts, updates = (
        checkpoint(get_enrolment_requests(log, kind))
        for kind in (INSERT_ENROLMENT, UPDATE_ENROLMENT)
    )
    result = replay_statements(
        _with_null_last_request_id(enrolments),
        inserts,
        updates,
        KEYS,
        STATE,
        LOCKED_STATE,
        "statement_id",
    )
    outcomes_by_kind = {
        INSERT_ENROLMENT: skew_aware_join(
            inserts, result.refused_inserts, ["statement_id"]
        ),
        UPDATE_ENROLMENT: skew_aware_join(
            updates, result.refused_updates, ["statement_id"]
        ),
    }
    outcome_expr = "if(reason IS NULL, 'accepted', 'refused') AS outcome"
    outcomes = union_with_labels(outcomes_by_kind, "request_kind")
    return result, outcomes.selectExpr(
        "request_id", "statement_id", "request_kind", outcome_expr, "reason"
    )


def append_to_audit_log(inserted: DataFrame, output: JobOutput) -> DataFrame:
    """Append the inserted enrolments to the audit log in request order, and return the persisted log.

    Log IDs are assigned in a separate stage to keep the append idempotent: a retry sees the same rows and skips them.
    """
    audit_table = output.table("audit", "enrolment_log", AUDIT_COLUMNS)
    audit_exprs = {
        "usuario_accion": "db_login",
        "fecha_accion": "requested_at",
        "accion": literal(INSERT_ACTION),
    }

    def build_audit_rows() -> DataFrame:
        last_id = (
            output.spark.table(audit_table)
            .selectExpr("coalesce(max(log_id), 0)")
            .first()[0]
        )
        requests = select_columns(
            inserted, ["request_id", *KEYS, "db_login", "requested_at"]
        )
        return audit_inserts(
            requests, KEYS, audit_exprs, last_id, order_by="request_id"
        )

    return append_table(
        output.stage("audit_rows", build_audit_rows), audit_table, ["log_id"]
    )


def materialize_confirmed_keys(
    data_dir: CandidatePaths, output: JobOutput
) -> DataFrame:
    """Write the confirmed enrolment keys to a bucketed table, once per fingerprint of the enrolments table."""
    spark = output.spark
    confirmed_keys = (
        ENROLMENTS.read(spark, data_dir)
        .filter(f"{STATE} = {literal(LOCKED_STATE)}")
        .select(*KEYS)
    )
    return output.bucketed(
        f"confirmed_{compute_fingerprint(spark, [ENROLMENTS.locate(spark, data_dir)])}",
        confirmed_keys,
        KEYS,
    )


def count_violations(updates: DataFrame, confirmed_keys: DataFrame) -> DataFrame:
    """Return ``n_updates`` and ``n_violations`` per day and enrolment, aggregating before the join to limit skew."""
    agg_exprs = aliased_columns(
        n_updates="count(*)",
        n_violations=f"count_if({STATE} != {literal(LOCKED_STATE)})",
    )
    daily_counts = checkpoint(updates.groupBy("request_day", *KEYS).agg(*agg_exprs))
    violations = daily_counts.filter("n_violations > 0").join(
        confirmed_keys, list(KEYS), "left_semi"
    )
    return union_all([daily_counts.drop("n_violations"), violations.drop("n_updates")])


def enrolment_insert_audit(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Insert new enrolments, applying each statement atomically.

    Writes the updated table and the rejected statements. Returns the audit log, with one row per inserted enrolment.
    """
    enrolments = ENROLMENTS.read(spark, data_dir)
    requests = checkpoint(
        get_enrolment_requests(CLUB_REQUESTS.read(spark, data_dir), INSERT_ENROLMENT)
    )
    output = JobOutput(spark, "enrolment_insert_audit", output_dir).bind_inputs(
        [ENROLMENTS, CLUB_REQUESTS], data_dir
    )
    rejected = refused_inserts(enrolments, requests, KEYS, "statement_id")
    inserted = drop_rejected_statements(requests, rejected, "statement_id")
    tables = {
        "enrolments": enrolments.unionByName(
            select_columns(inserted, enrolments.columns)
        ),
        "refused_statements": rejected,
    }
    write_tasks = {
        "tables": lambda: output.write_all(tables),
        "log": lambda: append_to_audit_log(inserted, output),
    }
    return run_concurrently(spark, write_tasks)["log"]


def enrolment_update_guarded(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Merge the updates, rejecting an entire statement if it would revert a stored confirmation.

    The source table is never modified. The updated table is written to the output with the rejected statements. It
    is treated as committed only once complete, and is not rewritten on a rerun.
    """
    output = JobOutput(spark, "enrolment_update_guarded", output_dir).bind_inputs(
        [ENROLMENTS, CLUB_REQUESTS], data_dir
    )

    def merge_updates() -> None:
        updates = checkpoint(
            get_enrolment_requests(
                CLUB_REQUESTS.read(spark, data_dir), UPDATE_ENROLMENT
            )
        )
        enrolments = _with_null_last_request_id(ENROLMENTS.read(spark, data_dir))
        result = update_guarded(
            enrolments, updates, KEYS, STATE, LOCKED_STATE, "statement_id", "request_id"
        )
        output.write_all(
            {"enrolments": result.table, "refused_statements": result.outcomes}
        )

    output.once("merge", merge_updates)
    return output.read("enrolments")


def enrolment_change_replay(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Replay inserts and updates in statement order. Writes the final table and each statement's outcome."""
    result, outcomes = replay_enrolments(
        ENROLMENTS.read(spark, data_dir), CLUB_REQUESTS.read(spark, data_dir)
    )
    tables = {
        "enrolments": result.table,
        "verdicts": outcomes.drop("request_id").distinct(),
    }
    return JobOutput(spark, "enrolment_change_replay", output_dir).write_all(tables)[
        "enrolments"
    ]


def enrolment_state_violations(
    spark: SparkSession, data_dir: CandidatePaths
) -> DataFrame:
    """List the update requests that try to move a stored enrolment out of the confirmed state."""
    updates = get_enrolment_requests(
        CLUB_REQUESTS.read(spark, data_dir), UPDATE_ENROLMENT
    )
    violations = find_transition_violations(
        ENROLMENTS.read(spark, data_dir), updates, KEYS, STATE, LOCKED_STATE
    )
    return select_columns(
        violations,
        ["request_id", "statement_id", "db_login", *KEYS, "old_estado", "new_estado"],
    )


def enrolment_audit_stream(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Write an audit row for every enrolment as it arrives, exactly once across restarts."""
    output = JobOutput(spark, "enrolment_audit_stream", output_dir)
    audit_sink = AppendTable(spark, output.path("enrolment_log"), AUDIT_COLUMNS)
    audit_exprs = {
        "usuario_accion": "current_user()",
        "fecha_accion": "localtimestamp()",
        "accion": literal(INSERT_ACTION),
    }
    audit_stream(
        stream_table(ENROLMENTS, data_dir, output),
        audit_sink,
        KEYS,
        audit_exprs,
        output,
    )
    return audit_sink.read()


def enrolment_violation_stream(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of incoming updates and of those that try to revert a confirmation.

    A request may be redelivered at any time and must be counted only once, so the deduplication state is unbounded.
    """
    output = JobOutput(spark, "enrolment_violation_stream", output_dir)
    confirmed_keys = materialize_confirmed_keys(data_dir, output)
    daily_totals = RunningTotalsTable(
        spark,
        output.path("daily_counts"),
        {"request_day": "date"},
        ["n_updates", "n_violations"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_totals.add(count_violations(batch_df, confirmed_keys), batch_id)

    request_stream = filter_by_kind(
        stream_table(CLUB_REQUESTS, data_dir, output), UPDATE_ENROLMENT
    )
    updates = with_columns(
        request_stream, request_day="to_date(requested_at)", dni_socio="dni"
    )
    process_available_batches(
        deduplicate_stream(updates.select("request_id", "request_day", *KEYS, STATE)),
        process_batch,
        output,
    )
    return daily_totals.read()


def _with_null_last_request_id(enrolments: DataFrame) -> DataFrame:
    return with_columns(enrolments, last_request_id="bigint(NULL)")
