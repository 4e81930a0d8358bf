"""Class deletion and referential integrity checks."""

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions.sql import with_columns, aliased_columns
from tamiz.operators.changes import ChangeResult, delete_restricted
from tamiz.operators.reshape import union_all
from tamiz.operators.selection import select_columns
from tamiz.plans.club.requests import DELETE_CLASS, get_distinct_requests
from tamiz.plans.tables import (
    CLASS_SESSIONS,
    CLUB_CLASSES,
    CLUB_REQUESTS,
    ENROLMENTS,
    MEMBERS,
)
from tamiz.sources.outputs import JobOutput
from tamiz.sources.paths import CandidatePaths


def delete_classes(
    classes: DataFrame, sessions: DataFrame, log: DataFrame
) -> ChangeResult:
    """Apply the log's class deletions in request order."""
    requests = get_distinct_requests(log, DELETE_CLASS, ["statement_id", "cod_clase"])
    return delete_restricted(classes, sessions, requests, "cod_clase", "request_id")


def class_delete(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Delete requested classes that have no sessions, write the updated table and return each request's outcome."""
    result = delete_classes(
        *(
            table.read(spark, data_dir)
            for table in (CLUB_CLASSES, CLASS_SESSIONS, CLUB_REQUESTS)
        )
    )
    JobOutput(spark, "class_delete", output_dir).write("club_classes", result.table)
    return select_columns(result.outcomes, ["request_id", "cod_clase", "outcome"])


def club_reference_check(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Count sessions, enrolments and orphaned enrolments (missing session or member) per class.

    All four tables are counted in one aggregation, so map-side partial aggregation reduces skewed classes before
    the shuffle.
    """
    enrolments = ENROLMENTS.read(spark, data_dir)
    orphaned_enrolments = enrolments.join(
        MEMBERS.read(spark, data_dir).selectExpr("dni AS dni_socio"),
        "dni_socio",
        "left_anti",
    )
    dfs_by_metric = {
        "listings": CLUB_CLASSES.read(spark, data_dir).selectExpr("cod_clase"),
        "n_sessions": CLASS_SESSIONS.read(spark, data_dir),
        "n_enrolments": enrolments.selectExpr("cod_clase", "nro_sesion"),
        "n_unknown_member": orphaned_enrolments.selectExpr("cod_clase"),
    }
    tagged_df = union_all(
        df.selectExpr("*", f"1 AS {name}") for name, df in dfs_by_metric.items()
    )
    counts_by_session = tagged_df.groupBy("cod_clase", "nro_sesion").agg(
        *aliased_columns({name: f"count({name})" for name in dfs_by_metric})
    )
    counts_by_class = counts_by_session.groupBy("cod_clase").agg(
        *aliased_columns(
            class_exists="sum(listings) > 0",
            n_sessions="sum(n_sessions)",
            n_enrolments="sum(n_enrolments)",
            n_unknown_session="sum(if(n_sessions = 0, n_enrolments, 0))",
            n_unknown_member="sum(n_unknown_member)",
        )
    )
    return with_columns(counts_by_class, deletable="class_exists AND n_sessions = 0")
