"""Restartable batch job that processes the club's full request log."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions.sql import with_columns, is_in, literal, aliased_columns
from tamiz.operators.reshape import union_all
from tamiz.operators.selection import dedupe_rows, select_columns
from tamiz.plans.club import requests
from tamiz.plans.club.classes import delete_classes
from tamiz.plans.club.enrolments import KEYS, append_to_audit_log, replay_enrolments
from tamiz.plans.club.members import register_members
from tamiz.plans.tables import (
    CLASS_SESSIONS,
    CLUB_CLASSES,
    CLUB_REQUESTS,
    CLUB_TABLES,
    ENROLMENTS,
    MEMBERS,
)
from tamiz.runtime import run_concurrently
from tamiz.sources.catalog import check_keys, replace_table
from tamiz.sources.outputs import JobOutput
from tamiz.sources.paths import CandidatePaths
from tamiz.sources.tables import Table

WRITE_KINDS = (
    requests.REGISTER_MEMBER,
    requests.DELETE_CLASS,
    requests.INSERT_ENROLMENT,
    requests.UPDATE_ENROLMENT,
)
READ_ONLY_KINDS = (requests.FIND_MEMBERS, requests.AGE_REPORT)
REQUEST_COLUMNS = ["request_id", "statement_id", "request_kind"]


def club_batch_run(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Apply every request, writing the updated members, classes and enrolments, the audit log and all outcomes.

    Returns the number of requests and statements per kind and outcome. The three tables are independent, so their
    stages run concurrently. Each stage reads the original inputs, so resuming with the same ``output_dir`` is
    idempotent: no request is applied twice.
    """
    log, members, enrolments = (
        table.read(spark, data_dir) for table in (CLUB_REQUESTS, MEMBERS, ENROLMENTS)
    )
    classes = CLUB_CLASSES.read(spark, data_dir)
    sessions = CLASS_SESSIONS.read(spark, data_dir)
    output = JobOutput(spark, "club_batch_run", output_dir).bind_inputs(
        CLUB_TABLES, data_dir
    )
    stages = {
        "member_outcomes": partial(_apply_registrations, members, log, output),
        "class_outcomes": partial(_apply_deletions, classes, sessions, log, output),
        "enrolment_outcomes": partial(_apply_enrolments, enrolments, log, output),
        "other_outcomes": partial(_label_non_write_requests, log),
    }
    stage_results = run_concurrently(
        spark,
        {name: partial(output.stage, name, stage) for name, stage in stages.items()},
    )
    outcomes = union_all(
        select_columns(df, [*REQUEST_COLUMNS, "outcome"])
        for df in stage_results.values()
    )
    summary = outcomes.groupBy("request_kind", "outcome").agg(
        *aliased_columns(
            n_requests="count(*)", n_statements="count(DISTINCT statement_id)"
        )
    )
    return output.write("summary", summary)


def _apply_registrations(
    members: DataFrame, log: DataFrame, output: JobOutput
) -> DataFrame:
    result = register_members(members, log)
    _publish_table(result.table, MEMBERS, ["dni"], output)
    return _select_outcomes(result.outcomes, requests.REGISTER_MEMBER)


def _apply_deletions(
    classes: DataFrame, sessions: DataFrame, log: DataFrame, output: JobOutput
) -> DataFrame:
    result = delete_classes(classes, sessions, log)
    _publish_table(result.table, CLUB_CLASSES, ["cod_clase"], output)
    return _select_outcomes(result.outcomes, requests.DELETE_CLASS)


def _apply_enrolments(
    enrolments: DataFrame, log: DataFrame, output: JobOutput
) -> DataFrame:
    result, outcomes = replay_enrolments(enrolments, log)
    write_tasks = {
        "table": partial(_publish_table, result.table, ENROLMENTS, KEYS, output),
        "log": partial(append_to_audit_log, result.inserted, output),
    }
    run_concurrently(output.spark, write_tasks)
    return outcomes


def _label_non_write_requests(log: DataFrame) -> DataFrame:
    non_write_requests = dedupe_rows(
        select_columns(
            log.filter(f"NOT {is_in('request_kind', WRITE_KINDS)}"), REQUEST_COLUMNS
        )
    )
    return with_columns(
        non_write_requests,
        outcome=f"if({is_in('request_kind', READ_ONLY_KINDS)}, 'read_only', 'ignored')",
    )


def _select_outcomes(outcomes: DataFrame, kind: str) -> DataFrame:
    return select_columns(
        with_columns(outcomes, request_kind=literal(kind)),
        [*REQUEST_COLUMNS, "outcome"],
    )


def _publish_table(
    rows: DataFrame, table: Table, key: Sequence[str], output: JobOutput
) -> None:
    check_keys(
        replace_table(rows, output.table("club", table.name, table.columns)),
        key,
        table.name,
    )
