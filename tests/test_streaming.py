import datetime
import re

import pytest
from pyspark.errors import StreamingQueryException

from tamiz.plans.alerts.ridge import case_alert_stream
from tamiz.plans.club.enrolments import (
    KEYS,
    materialize_confirmed_keys,
    count_violations,
    enrolment_audit_stream,
    enrolment_violation_stream,
)
from tamiz.plans.club.members import member_register_stream
from tamiz.plans.flights.satisfaction import satisfaction_rates_stream
from tamiz.plans.flights.sql import RATES_BY_BOARDING_BAND
from tamiz.plans.intake.barrios import barrios_upsert_stream
from tamiz.plans.tables import (
    CLUB_REQUESTS,
    ENROLMENTS,
    FLIGHT_SURVEYS,
    MEMBERS,
    SOURCE_FILES,
)
from tamiz.sources.outputs import JobOutput
from tamiz.streaming.feeds import process_available_batches, stream_table
from tamiz.streaming.sinks import AppendTable, UpsertTable
from tests.odd_rows import make_edge_case_responses
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_column,
    configured,
    final_plan,
    create_df,
    read_records,
    write_table,
)


def run_with_restart(job, spark, data_dir, output_dir, monkeypatch):
    """Fail the job after its second micro-batch is written but before the checkpoint commit, then restart it."""
    original_append = AppendTable.append

    def append_then_fail(table, batch_df, batch_id):
        result = original_append(table, batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped for the test")
        return result

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(AppendTable, "append", append_then_fail)
        job(spark, data_dir, output_dir)
    return job(spark, data_dir, output_dir)


@pytest.mark.parametrize(
    "job",
    [
        case_alert_stream,
        enrolment_violation_stream,
        member_register_stream,
        satisfaction_rates_stream,
        barrios_upsert_stream,
    ],
    ids=lambda job: job.__name__,
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, small_data_dir, tmp_path, monkeypatch, job
):
    assert_rows(
        run_with_restart(job, spark, small_data_dir, str(tmp_path), monkeypatch),
        job(spark, small_data_dir).collect(),
    )


def test_enrolments_are_audited_exactly_once_across_restart(
    spark, data_dir, tmp_path, monkeypatch
):
    audit_df = run_with_restart(
        enrolment_audit_stream, spark, data_dir, str(tmp_path), monkeypatch
    )
    assert_rows(
        audit_df.select(*KEYS),
        [[row[name] for name in KEYS] for row in read_records(data_dir, ENROLMENTS)],
    )
    audit_pdf = audit_df.toPandas()
    assert (
        audit_pdf.log_id.is_unique
        and audit_pdf.log_id.min() == 1
        and audit_pdf.fecha_accion.notna().all()
    )
    assert audit_pdf.usuario_accion.nunique() == 1 and set(audit_pdf.accion) == {
        "Nueva Inscripción"
    }


def test_files_added_later_get_higher_audit_ids(spark, tmp_path):
    for part, member_ids in enumerate([[1, 2], [], [3]]):
        write_table(
            tmp_path, ENROLMENTS, [{"dni_socio": dni} for dni in member_ids], part
        )
        audit_df = enrolment_audit_stream(spark, str(tmp_path), str(tmp_path / "out"))
    assert_rows(audit_df.select("log_id", "dni_socio"), [(1, 1), (2, 2), (3, 3)])


def test_registration_keeps_lowest_request_id_even_if_it_arrives_late(spark, tmp_path):
    def make_request(request_id, dni, email="made-up"):
        return {
            "request_id": request_id,
            "request_kind": "register_member",
            "dni": dni,
            "nombre": "",
            "apellido": "",
            "email": email,
        }

    write_table(tmp_path, MEMBERS, [make_request(None, 1)])
    batches = [
        [make_request(9, 2), make_request(1, 2, None)],
        [make_request(5, 2), make_request(2, 1), make_request(1, 2, None)],
        [make_request(9, 2)],
    ]
    for part, requests in enumerate(batches):
        write_table(tmp_path, CLUB_REQUESTS, requests, part)
        members_df = member_register_stream(spark, str(tmp_path), str(tmp_path / "out"))
    assert_rows(members_df.select("dni", "request_id"), [(1, None), (2, 5)])
    assert spark.read.parquet(str(tmp_path / "out/incomplete_requests")).count() == 1


def test_duplicate_and_late_requests_are_counted_once(spark, tmp_path):
    key = {"dni": 1, "dni_socio": 1, "cod_clase": "c", "nro_sesion": 1}

    def make_update(request_id, day, status):
        metadata = {
            "request_kind": "update_enrolment",
            "requested_at": datetime.datetime(2025, 1, day, 23, 59),
        }
        return {**key, **metadata, "request_id": request_id, "estado": status}

    write_table(tmp_path, ENROLMENTS, [{**key, "estado": "Confirmada"}])
    batches = [
        [make_update(1, 9, "Cancelada")] * 500,
        [make_update(1, 9, "Cancelada"), make_update(2, 1, None)],
    ]
    for part, requests in enumerate(batches):
        write_table(tmp_path, CLUB_REQUESTS, requests, part)
        daily_counts_df = enrolment_violation_stream(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert_rows(
        daily_counts_df,
        [(datetime.date(2025, 1, 9), 1, 1), (datetime.date(2025, 1, 1), 1, 0)],
    )


def test_responses_are_deduplicated_with_concatenated_state_key(spark, tmp_path):
    responses = make_edge_case_responses()
    for part, batch in enumerate([responses[::2] * 2, [], responses]):
        write_table(tmp_path, FLIGHT_SURVEYS, batch, part)
        rates_df = satisfaction_rates_stream(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert_matches_sql(rates_df, RATES_BY_BOARDING_BAND, tmp_path)
    state_keys_df = (
        spark.read.format("statestore")
        .load(str(tmp_path / "out/_stream"))
        .select("key.*")
    )
    assert state_keys_df.columns == ["arrival_delay", "satisfaction", "_cells"]
    assert set(collect_column(state_keys_df, "satisfaction")) == {
        "satisfied",
        "SATISFIED",
        "neutral or dissatisfied",
    }


def test_late_file_inserts_new_keys_without_overwriting_newer_rows(spark, tmp_path):
    for file_id, (day, content) in enumerate(
        [(20, b"h\n1,,new"), (10, b"h\n1,t,old\n2,t,old")]
    ):
        file_record = {
            "file_id": file_id,
            "folder": "barrios_csv",
            "modified_at": datetime.datetime(2025, 1, day),
            "file_bytes": content,
        }
        write_table(tmp_path, SOURCE_FILES, [file_record], file_id)
        barrios_df = barrios_upsert_stream(spark, str(tmp_path), str(tmp_path / "out"))
    assert_rows(
        barrios_df.drop("modified_at"), [(1, None, "new", 0), (2, "t", "old", 1)]
    )


def test_upsert_table_compaction_preserves_rows(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        {"k": "int", "v": "int"},
        ["k"],
        ["v"],
        last=True,
        compact_every=2,
    )
    assert table.read().count() == 0
    for batch_id, rows in [
        (0, [(1, 5)]),
        (1, [(1, 3), (2, 1)]),
        (1, [(1, 3), (2, 1)]),
        (2, [(2, 4), (2, 2)]),
    ]:
        table.merge(create_df(spark, "k int, v int", *rows), batch_id)
    assert_rows(table.read(), [(1, 5), (2, 4)])
    assert_rows(table.compact(), [(1, 5), (2, 4)])


def test_single_file_source_is_split_into_batches_and_picks_up_new_files(
    spark, tmp_path
):
    output = JobOutput(spark, "test", str(tmp_path / "out"))
    batches = []
    for part, member_ids in enumerate([range(6), [6]]):
        write_table(
            tmp_path, MEMBERS, [{"dni": dni} for dni in member_ids], f"{part} of 2"
        )
        process_available_batches(
            stream_table(MEMBERS, str(tmp_path), output),
            lambda df, _: batches.append(collect_column(df, "dni")),
            output,
        )
    assert batches == [[0, 1], [2, 3], [4, 5], [6]]


def test_rejected_files_are_recorded_with_reason(spark, tmp_path):
    # The second and third files are intentionally invalid (non-UTF-8 bytes and a duplicate key).
    contents = [b"h\n1,t,fine", b"h\n2,t,caf\xe9", b"h\n3,t,once\n3,t,twice"]
    file_records = [
        {"file_id": n, "folder": "barrios_csv", "file_bytes": content}
        for n, content in enumerate(contents)
    ]
    write_table(tmp_path, SOURCE_FILES, file_records)
    assert collect_column(
        barrios_upsert_stream(spark, str(tmp_path), str(tmp_path / "out")), "id_barrio"
    ) == [1]
    rejected_df = spark.read.parquet(str(tmp_path / "out/faulty_files")).select(
        "file_id", "reason"
    )
    assert_rows(rejected_df, [(1, "not_utf8"), (2, "repeated_key")])


def find_first_join_or_exchange_after_scans(plan, location):
    """For each file scan of `location`, yield "Join" or "Exchange", whichever is its nearer ancestor in the plan."""
    ancestors = {}
    for line in plan.split("== Initial Plan ==")[0].splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = {
            level: node for level, node in ancestors.items() if level < depth
        } | {depth: line}
        if "FileScan" in line and location in line:
            yield re.findall("Join|Exchange", " ".join(ancestors.values()))[-1]


def test_confirmed_keys_are_not_shuffled_before_join_with_updates(
    spark, small_data_dir, tmp_path, as_if_large
):
    confirmed_df = materialize_confirmed_keys(
        small_data_dir, JobOutput(spark, "test", str(tmp_path))
    )
    plan = final_plan(
        count_violations(
            confirmed_df.selectExpr("*", "1 AS request_day", "'other' AS estado"),
            confirmed_df,
        )
    )
    assert list(find_first_join_or_exchange_after_scans(plan, "confirmed_")) == ["Join"]


def test_upsert_table_shuffles_only_changed_keys(spark, tmp_path, as_if_large):
    table = UpsertTable(spark, str(tmp_path), {"k": "int", "v": "int"}, ["k"], ["v"])
    table.start_from(create_df(spark, "k int, v int", (1, 5), (2, 5), (None, 5)))
    table.merge(create_df(spark, "k int, v int", (2, 4), (3, 4), (None, 6)), 0)
    assert_rows(table.read(), [(1, 5), (2, 4), (3, 4), (None, 5)])
    with configured(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        assert list(
            find_first_join_or_exchange_after_scans(
                final_plan(table.read()), "versions"
            )
        ) == ["Join", "Join"]
