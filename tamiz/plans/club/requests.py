"""Helpers for filtering the request log by request kind."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tamiz.functions.sql import literal
from tamiz.operators.selection import dedupe_rows, select_columns

REGISTER_MEMBER = "register_member"
FIND_MEMBERS = "find_members"
AGE_REPORT = "age_report"
DELETE_CLASS = "delete_class"
INSERT_ENROLMENT = "insert_enrolment"
UPDATE_ENROLMENT = "update_enrolment"


def filter_by_kind(request_log: DataFrame, kind: str) -> DataFrame:
    """Return requests of the given kind, including duplicate deliveries."""
    return request_log.filter(f"request_kind = {literal(kind)}")


def get_distinct_requests(
    request_log: DataFrame, kind: str, cols: Iterable[str]
) -> DataFrame:
    """Return deduplicated requests of the given kind, projected to ``request_id`` and ``cols``."""
    return dedupe_rows(
        select_columns(filter_by_kind(request_log, kind), ["request_id", *cols])
    )
