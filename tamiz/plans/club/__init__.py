"""Jobs that apply a request log to a club's members, classes and enrolments, enforcing its business rules."""

from tamiz.plans.club.batch import club_batch_run
from tamiz.plans.club.classes import class_delete, club_reference_check
from tamiz.plans.club.enrolments import (
    enrolment_audit_stream,
    enrolment_change_replay,
    enrolment_insert_audit,
    enrolment_state_violations,
    enrolment_update_guarded,
    enrolment_violation_stream,
)
from tamiz.plans.club.members import (
    member_age_report,
    member_counts_at_call,
    member_register,
    member_register_stream,
    member_search,
)

__all__ = [
    "class_delete",
    "club_batch_run",
    "club_reference_check",
    "enrolment_audit_stream",
    "enrolment_change_replay",
    "enrolment_insert_audit",
    "enrolment_state_violations",
    "enrolment_update_guarded",
    "enrolment_violation_stream",
    "member_age_report",
    "member_counts_at_call",
    "member_register",
    "member_register_stream",
    "member_search",
]
