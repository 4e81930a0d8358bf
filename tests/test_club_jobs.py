from collections import defaultdict

import pandas as pd
import pytest

from tamiz.plans.club import batch, enrolments, members, sql
from tamiz.plans.tables import CLUB_REQUESTS, ENROLMENTS, MEMBERS
from tests import brute_force
from tests.support import assert_rows, read_records, run_sql, write_table


def replay_club_requests(input_dir):
    return brute_force.replay_requests(
        read_records(input_dir, ENROLMENTS), read_records(input_dir, CLUB_REQUESTS)
    )


def compute_expected_summary(input_dir):
    outcomes = replay_club_requests(input_dir)[1]
    for query in (sql.REGISTRATION_OUTCOMES, sql.DELETION_OUTCOMES):
        outcomes.update(
            (request_id, outcome)
            for request_id, _, outcome in run_sql(query, input_dir)[1]
        )
    groups = defaultdict(set)
    for request in read_records(input_dir, CLUB_REQUESTS):
        kind = request["request_kind"]
        outcome = outcomes.get(
            request["request_id"],
            "read_only" if kind in ("find_members", "age_report") else "ignored",
        )
        groups[kind, outcome].add((request["request_id"], request["statement_id"]))
    return [
        (*group, len(ids), len({statement_id for _, statement_id in ids}))
        for group, ids in groups.items()
    ]


def test_replay_matches_sequential_execution(spark, any_data_dir, tmp_path):
    expected_rows, outcomes, _ = replay_club_requests(any_data_dir)
    assert_rows(
        enrolments.enrolment_change_replay(spark, any_data_dir, str(tmp_path)),
        expected_rows,
    )
    requests = [
        request
        for request in read_records(any_data_dir, CLUB_REQUESTS)
        if request["request_id"] in outcomes
    ]
    statement_outcomes = {
        (
            request["statement_id"],
            request["request_kind"],
            outcomes[request["request_id"]],
        )
        for request in requests
    }
    assert_rows(
        spark.read.parquet(str(tmp_path / "verdicts")).drop("reason"),
        statement_outcomes,
    )


def test_batch_interrupted_after_audit_resumes_idempotently(
    spark, any_data_dir, tmp_path, monkeypatch
):
    def append_audit_then_fail(*args):
        enrolments.append_to_audit_log(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(batch, "append_to_audit_log", append_audit_then_fail)
        batch.club_batch_run(spark, any_data_dir, str(tmp_path))
    monkeypatch.setattr(batch, "register_members", pytest.fail)
    assert_rows(
        batch.club_batch_run(spark, any_data_dir, str(tmp_path)),
        compute_expected_summary(any_data_dir),
    )

    expected_enrolments, _, inserted = replay_club_requests(any_data_dir)
    sorted_inserts = sorted(inserted, key=lambda request: request["request_id"])
    audit_df = spark.read.parquet(str(tmp_path / "audit/enrolment_log")).select(
        "log_id", *brute_force.KEY_COLUMNS
    )
    assert_rows(
        audit_df,
        [
            (log_id, *(row[name] for name in brute_force.KEY_COLUMNS))
            for log_id, row in enumerate(sorted_inserts, 1)
        ],
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "club/enrolments")),
        [row[:-1] for row in expected_enrolments],
    )
    expected_members = [
        row[:-1] for row in run_sql(sql.MEMBERS_AFTER_REGISTRATIONS, any_data_dir)[1]
    ]
    assert_rows(spark.read.parquet(str(tmp_path / "club/members")), expected_members)


def test_batch_without_write_requests_leaves_tables_unchanged(
    spark, small_data_dir, tmp_path
):
    kinds = ["Delete_Class", "age_report", "age_report"]
    write_table(
        tmp_path,
        CLUB_REQUESTS,
        [
            {"request_id": i, "statement_id": 1, "request_kind": k}
            for i, k in enumerate(kinds)
        ]
        * 2,
    )
    summary_df = batch.club_batch_run(
        spark, [str(tmp_path), small_data_dir], str(tmp_path / "out")
    )
    assert_rows(
        summary_df,
        [("Delete_Class", "ignored", 1, 1), ("age_report", "read_only", 2, 1)],
    )
    assert len(pd.read_parquet(tmp_path / "out/club/enrolments")) == len(
        read_records(small_data_dir, ENROLMENTS)
    )


def test_insert_rerun_keeps_one_audit_row_per_new_enrolment(
    spark, small_data_dir, tmp_path
):
    audit_rows = enrolments.enrolment_insert_audit(
        spark, small_data_dir, str(tmp_path)
    ).collect()
    assert_rows(
        enrolments.enrolment_insert_audit(spark, small_data_dir, str(tmp_path)),
        audit_rows,
    )
    table = pd.read_parquet(tmp_path / "enrolments")
    assert len(table) == len(read_records(small_data_dir, ENROLMENTS)) + len(audit_rows)
    assert not table.duplicated(list(brute_force.KEY_COLUMNS)).any()


def test_registration_writes_updated_members_and_rejected_requests(
    spark, small_data_dir, tmp_path
):
    outcomes = members.member_register(spark, small_data_dir, str(tmp_path)).toPandas()
    table = pd.read_parquet(tmp_path / "members")
    is_inserted = outcomes.outcome == "inserted"
    assert (
        table.dni.is_unique
        and len(table) == len(read_records(small_data_dir, MEMBERS)) + is_inserted.sum()
    )
    assert set(pd.read_parquet(tmp_path / "refused_requests").request_id) == set(
        outcomes.request_id[~is_inserted]
    )
