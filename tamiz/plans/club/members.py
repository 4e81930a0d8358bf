"""Member registration and search jobs."""

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions.sql import all_not_null, with_columns, aliased_columns
from tamiz.functions.text import collation_key
from tamiz.operators.changes import ChangeResult, insert_validated
from tamiz.operators.features import age_report
from tamiz.operators.joins import lookup
from tamiz.operators.ordering import with_running_totals
from tamiz.operators.reshape import union_all
from tamiz.operators.selection import search_with_count, select_columns
from tamiz.plans.club.requests import (
    AGE_REPORT,
    FIND_MEMBERS,
    REGISTER_MEMBER,
    filter_by_kind,
    get_distinct_requests,
)
from tamiz.plans.tables import CLUB_REQUESTS, MEMBERS
from tamiz.runtime import run_concurrently
from tamiz.sources.outputs import JobOutput
from tamiz.sources.paths import CandidatePaths
from tamiz.streaming.feeds import process_available_batches, stream_table
from tamiz.streaming.sinks import AppendTable, UpsertTable

REQUIRED_COLUMNS = ("dni", "nombre", "apellido", "email")

# Template for one line of the age report.
REPORT_LINE_TEMPLATE = "Socio: {nombre} {apellido} (DNI: {dni}) - Edad: {edad} años."


def register_members(members: DataFrame, request_log: DataFrame) -> ChangeResult:
    """Validate and insert the logged registrations in request order."""
    requests = get_distinct_requests(
        request_log, REGISTER_MEMBER, ["statement_id", *MEMBERS.columns]
    )
    return insert_validated(members, requests, "dni", REQUIRED_COLUMNS, "request_id")


def member_register(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Register new members, rejecting requests with missing required fields or a duplicate ``dni``.

    Writes the updated members table and the rejected requests. Returns the outcome of each request.
    """
    result = register_members(
        MEMBERS.read(spark, data_dir), CLUB_REQUESTS.read(spark, data_dir)
    )
    rejected = result.outcomes.filter("outcome != 'inserted'").withColumnRenamed(
        "outcome", "reason"
    )
    JobOutput(spark, "member_register", output_dir).write_all(
        {"members": result.table, "refused_requests": rejected}
    )
    return select_columns(result.outcomes, ["request_id", "dni", "outcome"])


def member_search(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Return the members of each searched locality and write the match counts, including zeros."""
    searches = filter_by_kind(CLUB_REQUESTS.read(spark, data_dir), FIND_MEMBERS)
    matches, counts = search_with_count(
        MEMBERS.read(spark, data_dir),
        "localidad",
        searches,
        REQUIRED_COLUMNS,
        out="n_members",
    )
    JobOutput(spark, "member_search", output_dir).write("members_found", counts)
    return matches


def member_age_report(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Return a report line per member of each requested locality, with ages as of its latest request year."""
    requests = filter_by_kind(CLUB_REQUESTS.read(spark, data_dir), AGE_REPORT)
    report_dates = requests.groupBy("localidad").agg(
        *aliased_columns(report_date="max(requested_at)")
    )
    members = lookup(
        MEMBERS.read(spark, data_dir), report_dates, ["localidad"], "inner"
    )
    lines = age_report(
        members,
        "fecha_nacimiento",
        "report_date",
        REPORT_LINE_TEMPLATE,
        age="edad",
        out="report_line",
    )
    return select_columns(lines, ["localidad", "dni", "edad", "report_line"])


def member_counts_at_call(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Return the point-in-time member count for each locality search, ignoring case and trailing spaces.

    Existing members, accepted registrations and searches are unioned into one timeline per locality. Each search
    takes its count from the running total, which avoids joining searches to members.
    """
    members = MEMBERS.read(spark, data_dir)
    request_log = CLUB_REQUESTS.read(spark, data_dir)
    registered = register_members(members, request_log).outcomes.filter(
        "outcome = 'inserted'"
    )
    locality_key = collation_key("localidad")
    timeline = union_all(
        [
            members.groupBy(*aliased_columns(town=locality_key)).agg(
                *aliased_columns(joined="count(localidad)")
            ),
            registered.select(
                "request_id",
                *aliased_columns(
                    town=locality_key, joined="bigint(localidad IS NOT NULL)"
                ),
            ),
            with_columns(
                get_distinct_requests(request_log, FIND_MEMBERS, ["localidad"]),
                town=locality_key,
                is_search="TRUE",
            ),
        ]
    )
    running_totals = with_running_totals(timeline, ["joined"], ["request_id"], ["town"])
    return running_totals.filter("is_search").selectExpr(
        "request_id", "localidad", "joined_before AS n_members"
    )


def member_register_stream(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Upsert streaming registrations into the members table, handling late and duplicate requests.

    For each ``dni``, the row with the lowest request ID is kept regardless of arrival order. Members from the
    initial table have a null request ID and are never overwritten.
    """
    output = JobOutput(spark, "member_register_stream", output_dir)
    columns = {**MEMBERS.columns, "request_id": "bigint"}
    members = UpsertTable(
        spark, output.path("members"), columns, ["dni"], ["request_id"]
    )
    incomplete = AppendTable(spark, output.path("incomplete_requests"), columns)
    members.start_from(
        with_columns(MEMBERS.read(spark, data_dir), request_id="bigint(NULL)")
    )

    def process_batch(requests: DataFrame, batch_id: int) -> None:
        is_complete = all_not_null(REQUIRED_COLUMNS)
        writes = {
            "members": lambda: members.merge(requests.filter(is_complete), batch_id),
            "incomplete": lambda: incomplete.append_new(
                requests.filter(f"NOT {is_complete}"), batch_id, "request_id"
            ),
        }
        run_concurrently(spark, writes)

    request_stream = filter_by_kind(
        stream_table(CLUB_REQUESTS, data_dir, output), REGISTER_MEMBER
    )
    process_available_batches(
        select_columns(request_stream, list(columns)), process_batch, output
    )
    return members.read()
