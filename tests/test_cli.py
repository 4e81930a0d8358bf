from pathlib import Path

import pytest

from tamiz import cli
from tamiz.plans.tables import BODY_MEASURES, CLASS_SESSIONS, CLUB_CLASSES, SOURCE_FILES
from tamiz.sources.sheets import table_from_csv
from tests.support import assert_rows, configured
from tests.workbook_builder import build_text_cell, build_workbook


def test_list_prints_jobs_with_descriptions(capsys):
    cli.main(["list"])
    assert (
        "body_trend_lines                Fit the straight trend"
        in capsys.readouterr().out
    )


def test_catalogue_includes_every_job_description():
    catalogue = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    for name, job in cli.find_jobs().items():
        assert f"| `{name}` | {job.__doc__.splitlines()[0]} |" in catalogue


def test_run_writes_result_to_output_dir_or_prints_it(
    spark, small_data_dir, tmp_path, capsys
):
    cli.main(
        [
            "run",
            "member_search",
            "--input",
            str(tmp_path),
            small_data_dir,
            "--output",
            str(tmp_path),
        ]
    )
    assert {"result", "members_found"} <= {path.name for path in tmp_path.iterdir()}
    cli.main(["run", "body_trend_lines", "--input", small_data_dir])
    assert "abdomen" in capsys.readouterr().out


def test_csv_import_maps_columns_by_position(spark, tmp_path):
    source = tmp_path / "sessions.csv"
    source.write_text("Class,Session\nYOGA01,2\n")
    cli.main(
        [
            "import",
            "class_sessions",
            "--format",
            "csv",
            "--input",
            str(source),
            "--output",
            str(tmp_path),
        ]
    )
    assert_rows(CLASS_SESSIONS.read(spark, str(tmp_path)), [("YOGA01", 2)])


def test_csv_import_maps_columns_by_header_and_rejects_misplaced_names(spark, tmp_path):
    source = tmp_path / "classes.csv"
    source.write_text('Descripcion,Room,COD CLASE\n"two\nlines",7,YOGA01\n')
    assert_rows(
        table_from_csv(spark, CLUB_CLASSES, str(source)), [("YOGA01", "two\nlines")]
    )
    source.write_text("Descripcion,Code\nYoga,YOGA01\n")
    with pytest.raises(ValueError, match="cod_clase"):
        table_from_csv(spark, CLUB_CLASSES, str(source))


def test_large_csv_without_multiline_values_is_split_into_partitions(spark, tmp_path):
    source = tmp_path / "sessions.csv"
    source.write_text(
        ",nro_sesion\n" + "".join(f'"a ""b""",{number}\n' for number in range(500))
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = table_from_csv(spark, CLASS_SESSIONS, str(source))
        assert df.rdd.getNumPartitions() > 2
        assert_rows(df, [('a "b"', number) for number in range(500)])


def test_folder_import_populates_source_files_table(spark, tmp_path):
    (tmp_path / "drop/barrios_csv").mkdir(parents=True)
    (tmp_path / "drop/barrios_csv/a.csv").write_bytes(b"id")
    path_args = ["--input", str(tmp_path / "drop"), "--output", str(tmp_path)]
    cli.main(["import", "source_files", "--format", "folders", *path_args])
    assert_rows(
        SOURCE_FILES.read(spark, str(tmp_path)).drop("modified_at"),
        [(1, "barrios_csv", "a.csv", b"id")],
    )


def test_workbook_import_orders_by_file_name_and_fails_on_unreadable_file(
    spark, tmp_path
):
    input_dir = tmp_path / "books"
    input_dir.mkdir()
    for name, body_fat in (("b.xlsx", 20.5), ("a.xlsx", 11)):
        (input_dir / name).write_bytes(
            build_workbook(
                f"<row>{build_text_cell('A1', 'grc')}</row><row><c><v>{body_fat}</v></c></row>"
            )
        )
    command = [
        "import",
        "body_measures",
        "--format",
        "xlsx",
        "--input",
        str(input_dir),
        "--output",
        str(tmp_path),
    ]
    cli.main(command)
    (input_dir / "c.xlsx").write_text("made up for the test: not a workbook")
    with pytest.raises(ValueError, match="c.xlsx"):
        cli.main(command)
    assert_rows(
        BODY_MEASURES.read(spark, str(tmp_path)).select("row_no", "grc"),
        [(1, 11.0), (2, 20.5)],
    )
