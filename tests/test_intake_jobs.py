"""Tests for the file ingestion jobs, checked against Python's parsers. All inline malformed files are synthetic."""

import datetime
import hashlib
import json
import os

import pandas as pd
import pytest

from tamiz.plans.intake import barrios, exports, folders
from tamiz.plans.shoppers.preparation import shopper_export_run
from tamiz.plans.tables import CASE_REGISTER, FLIGHT_SURVEYS, SOURCE_FILES
from tests import brute_force
from tests.support import assert_rows, read_records, write_table


def read_source_files(input_dir, *names):
    files = sorted(
        read_records(input_dir, SOURCE_FILES), key=lambda file: file["file_id"]
    )
    return [
        (file["file_id"], file["file_bytes"])
        for file in files
        if file["folder"] in names
    ]


def test_workbook_ingest_maps_columns_by_header(spark, data_dir, tmp_path):
    expected, unreadable_ids = [], set()
    for file_id, content in read_source_files(data_dir, "case_workbooks"):
        rows = brute_force.parse_first_sheet(content)
        unreadable_ids |= set() if rows else {file_id}
        column_letters = {
            name: letter for letter, name in reversed(rows.pop(1, {}).items())
        }
        for row_number, cells in rows.items():
            values = [
                cells.get(column_letters.get(name)) for name in CASE_REGISTER.content
            ]
            expected.append(
                (
                    file_id,
                    row_number,
                    *map(
                        brute_force.typed_cell, values, CASE_REGISTER.content.values()
                    ),
                )
            )
    assert_rows(exports.case_workbook_ingest(spark, data_dir, str(tmp_path)), expected)
    assert set(pd.read_parquet(tmp_path / "rejects").file_id) == unreadable_ids


def test_survey_ingest_maps_columns_by_position(spark, data_dir, tmp_path):
    valid_rows, rejected_count = [], 0
    for file_id, content in read_source_files(data_dir, "survey_csv"):
        for fields in brute_force.parse_csv_records(content)[1:]:
            values = len(fields) == 25 and brute_force.cast_record(
                fields, FLIGHT_SURVEYS.columns.values()
            )
            valid_rows += [(file_id, *values)] if values else []
            rejected_count += not values
    assert_rows(exports.survey_csv_ingest(spark, data_dir, str(tmp_path)), valid_rows)
    assert pd.read_parquet(tmp_path / "rejects").record.count() == rejected_count > 0


def test_shopper_ingest_maps_columns_by_header(spark, data_dir):
    valid_rows = []
    for file_id, content in read_source_files(data_dir, "shopper_csv"):
        header, *records = brute_force.parse_csv_records(content) or [[]]
        columns = [
            name.lower().replace(" ", "_").replace("_(usd)", "") for name in header
        ]
        for record in (record for record in records if len(record) == len(columns)):
            fields = [
                record[columns.index(name)] if name in columns else ""
                for name in exports.SHOPPER_COLUMNS
            ]
            values = brute_force.cast_record(fields, exports.SHOPPER_COLUMNS.values())
            valid_rows += [(file_id, *values)] if values else []
    assert_rows(exports.shopper_csv_ingest(spark, data_dir), valid_rows)


def test_schema_is_inferred_per_file(spark, data_dir):
    expected = []
    for file_id, content in read_source_files(data_dir, "survey_csv", "shopper_csv"):
        header, *records = brute_force.parse_csv_records(content) or [[]]
        records = [record for record in records if len(record) == len(header)]
        for ordinal, name in enumerate(header):
            values = [
                record[ordinal]
                for record in records
                if record[ordinal] not in brute_force.NULL_MARKERS
            ]
            dtype = "double" if all(map(brute_force.is_decimal, values)) else "string"
            dtype = (
                "bigint" if values and all(map(brute_force.is_whole, values)) else dtype
            )
            expected.append(
                (
                    file_id,
                    ordinal,
                    name or f"Unnamed: {ordinal}",
                    dtype,
                    len(records),
                    len(records) - len(values),
                )
            )
    assert_rows(exports.csv_schema_inference(spark, data_dir), expected)


def test_json_load_is_atomic_per_file_and_idempotent(spark, data_dir, tmp_path):
    expected, seen_ids = [], set()
    for file_id, content in read_source_files(data_dir, "barrios_json"):
        rows = brute_force.parse_neighbourhoods(content) or []
        ids = {row[0] for row in rows}
        expected += [] if ids & seen_ids else [(*row, file_id) for row in rows]
        seen_ids |= ids
    for _ in range(2):
        assert_rows(barrios.barrios_json_load(spark, data_dir, str(tmp_path)), expected)


def test_json_load_reports_rejection_reason_per_file(spark, tmp_path):
    documents = {
        "loaded": [{"id": "1", "nombre": "😀" * 100}],
        "key_claimed_earlier": [{"id": 1}, {"id": 2}],
        "null_key": [{"id": 3}, {}],
        "repeated_key": [{"id": 4}, {"id": "4"}],
        "bad_id_barrio": [{"id": 2**63}],
        "bad_comuna": [{"id": 5, "comuna": 2**31}],
        "long_nombre_barrio": [{"id": 6, "nombre": "x" * 101}],
    }
    contents = [
        json.dumps({"features": [{"properties": p} for p in features]}).encode()
        for features in documents.values()
    ]
    files = [
        {"file_id": i, "folder": "barrios_json", "file_bytes": content}
        for i, content in enumerate([*contents, b"{"])
    ]
    write_table(tmp_path, SOURCE_FILES, files)
    assert_rows(
        barrios.barrios_json_load(spark, str(tmp_path), str(tmp_path / "out")),
        [(1, "😀" * 100, None, 0)],
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out/refused_files")),
        list(enumerate([*documents, "not_json"]))[1:],
    )


def test_csv_reload_overwrites_existing_rows(spark, small_data_dir, tmp_path):
    barrios.barrios_csv_reload(spark, small_data_dir, str(tmp_path / "out"))
    write_table(
        tmp_path,
        SOURCE_FILES,
        [
            {
                "file_id": 9,
                "folder": "barrios_csv",
                "file_bytes": 'h\r\n-1,,"Ñ", sur\r\n'.encode(),
            }
        ],
    )
    assert_rows(
        barrios.barrios_csv_reload(spark, str(tmp_path), str(tmp_path / "out")),
        [(-1, None, '"Ñ", sur', 9)],
    )


def test_folder_intake_ingests_each_file_once_with_stable_ids(spark, tmp_path):
    first_batch = [
        ("b", "z.csv", 10, b"x"),
        ("a", "é x.csv", 20, b"x"),
        ("b", "Y.csv", 20, b""),
        ("b", "y.csv", 20, b"\xff"),
    ]
    expected = []
    for batch in (first_batch, [], [("a", "late.csv", 5, b"old")]):
        for folder, name, mtime, content in batch:
            path = tmp_path / "drop" / folder / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content)
            os.utime(path, (mtime, mtime))
            modified_at = datetime.datetime(1970, 1, 1, second=mtime)
            digest = hashlib.sha256(content).hexdigest()
            expected.append(
                (len(expected) + 1, folder, name, modified_at, len(content), digest)
            )
        assert_rows(
            folders.source_folder_intake(
                spark, str(tmp_path / "drop"), str(tmp_path / "out")
            ),
            expected,
        )
    assert SOURCE_FILES.read(spark, str(tmp_path / "out")).count() == len(expected)
    with pytest.raises(FileNotFoundError, match="absent"):
        folders.source_folder_intake(spark, str(tmp_path / "absent"))


def test_shopper_export_run_combines_files_and_preserves_extra_columns(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    header = "Age,Category,Review Rating,Size 2,Size,size,"
    (exports_dir / "1.csv").write_text(f"{header}\n20,A,2,x,L,no,no\nold,A,5,x,L,,\n")
    (exports_dir / "2.csv").write_text(
        'Age Group,REVIEW RATING,category,AGE\n"a,b",4,A,40\nNA,,A,60\n'
    )
    prepared_df = shopper_export_run(spark, str(exports_dir), str(tmp_path / "out"))
    assert_rows(
        prepared_df.select(
            "file_name", "age", "review_rating", "age_group", "other_fields"
        ),
        [
            ("1.csv", 20, 2.0, "Young Adult", "size=L|size_2=x"),
            ("2.csv", 40, 4.0, "Adult", "age_group=a,b"),
            ("2.csv", 60, 3.0, "Senior", None),
        ],
    )
    bad_records = pd.read_parquet(tmp_path / "out/bad_records")
    assert bad_records[["file_name", "reason"]].values.tolist() == [
        ["1.csv", "bad_age"]
    ]
    exported = pd.concat(
        map(pd.read_csv, (tmp_path / "out/shoppers_csv").glob("*.csv"))
    ).set_index("age")
    assert (exported["size"][20], exported.size_2[20], exported.age_group__2[40]) == (
        "L",
        "x",
        "a,b",
    )
