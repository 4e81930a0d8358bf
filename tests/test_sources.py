"""Tests for readers and writers. All corrupt files and edge-case strings are synthetic."""

import csv
import io
import os

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tamiz.sources import catalog
from tamiz.sources.csv import read_csv, reload_from_csv, write_csv
from tamiz.sources.delimited import infer_csv_schemas, parse_csv, split_plain_lines
from tamiz.sources.files import read_whole_text
from tamiz.sources.json import explode_json_array
from tamiz.sources.outputs import JobOutput
from tamiz.sources.tables import Table
from tamiz.sources.workbooks import read_workbooks
from tests.support import INF, assert_rows, create_df, write_table
from tests.workbook_builder import build_text_cell, build_workbook

PEOPLE = Table("people", {"id": "bigint", "name": "string"})


def files(spark, *contents):
    encoded = (
        content.encode() if isinstance(content, str) else content
        for content in contents
    )
    return create_df(spark, "file_id bigint, file_bytes binary", *enumerate(encoded, 1))


def test_table_is_read_from_first_matching_folder(spark, tmp_path):
    write_table(tmp_path / "b", PEOPLE, [{"id": 1, "name": "first"}])
    write_table(tmp_path / "c", PEOPLE, [{"id": 2, "name": "second"}])
    assert_rows(
        PEOPLE.read(spark, [str(tmp_path / name) for name in "abc"]), [(1, "first")]
    )
    with pytest.raises(FileNotFoundError, match="a/people.parquet"):
        PEOPLE.read(spark, str(tmp_path / "a"))
    with pytest.raises(ValueError, match="lacks the columns: age"):
        Table("people", {"id": "bigint", "age": "int"}).read(spark, str(tmp_path / "b"))


def test_csv_round_trips_values_and_overwrites_previous_output(spark, tmp_path):
    texts = [
        "a\r\nb",
        "a\nb",
        "a\rb",
        " ",
        "\tx ",
        "\\",
        'a\\"b',
        '""',
        "#x",
        "😀ñ",
        "a,b",
        "\n",
        "\ufeffz",
        "Na",
        "t",
        None,
    ]
    schema = {"t": "string", "x": "double", "b": "boolean"}
    rows = [
        (text, x, b) for text in texts for x, b in ((0.1 + 0.2, True), (-INF, None))
    ]
    write_csv(spark.range(3), str(tmp_path))
    write_csv(
        create_df(
            spark, "t string, x double, b boolean", *rows, ("N/A", 1e-300, False)
        ).repartition(4),
        str(tmp_path),
    )
    result_df = read_csv(spark, [str(tmp_path / "absent"), str(tmp_path)], schema)
    assert_rows(result_df, [*rows, (None, 1e-300, False)], rel=0, abs_tol=0)


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_csv(spark.range(3), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        ",Review Rating,t,gaps\r\n0,4.5,x,NA\r\n1,NA,7,\r\n"
    )
    df = read_csv(spark, str(tmp_path), multiline=False)
    assert df.dtypes == [
        ("Unnamed: 0", "bigint"),
        ("Review Rating", "double"),
        ("t", "string"),
        ("gaps", "double"),
    ]
    assert_rows(df, [(0, 4.5, "x", None), (1, None, "7", None)])


def test_read_whole_text_returns_one_row_per_file(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes("\ufeffñ\r\nb\n".encode())
    (tmp_path / "b.txt").write_bytes("ñ".encode("latin-1"))
    assert_rows(
        read_whole_text(spark, str(tmp_path)).select("file_text"),
        [("ñ\r\nb\n",), (None,)],
    )


@given(
    st.lists(
        st.tuples(*[st.text('a ,"\n\r\\ñ😀\u2028', min_size=1, max_size=6)] * 3),
        min_size=10,
        max_size=30,
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    st.sampled_from(["\n", "\r\n"]),
)
def test_parse_csv_round_trips_stdlib_writer_output(
    spark, rows, quoting, line_terminator
):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator=line_terminator).writerows(
        ["abc", *rows]
    )
    assert_rows(
        parse_csv(
            files(spark, buffer.getvalue()), dict.fromkeys("abc", "string")
        ).rows.drop("file_id"),
        rows,
    )


def test_malformed_records_do_not_affect_valid_records(spark):
    content = '\ufeff\nn,t\n1,ok\n2\n\n3,a,b\n4.0,x\n5,"open\n6,"NA"\n"",5" disk\n+8,'
    valid_df, rejected_df = parse_csv(
        files(spark, content, b"n,t\n1,\xf1", "", "n,t\n"),
        {"n": "bigint", "t": "string"},
    )
    assert_rows(
        valid_df,
        [
            (1, 1, "ok"),
            (1, 5, '"open'),
            (1, 6, None),
            (1, None, '5" disk'),
            (1, 8, None),
        ],
    )
    malformed_rows = [
        (1, 2, "field_count", "2"),
        (1, 3, "field_count", "3,a,b"),
        (1, 4, "bad_n", "4.0,x"),
    ]
    assert_rows(rejected_df, [*malformed_rows, (2, None, "not_utf8", None)])


def test_long_quoted_field_is_not_truncated(spark):
    value = 'a"\n' * 200_000
    escaped = value.replace('"', '""')
    assert_rows(
        parse_csv(files(spark, f't\n"{escaped}"\n'), {"t": "string"}).rows, [(1, value)]
    )


def test_headers_are_mapped_to_columns_per_file(spark):
    files_df = files(
        spark, "Extra,UNIT PRICE ($),Name,name\nx,1.5,left,right\n", "Name\nonly\n"
    )
    parsed = parse_csv(
        files_df, {"name": "string", "price": "double"}, {"unit_price_($)": "price"}
    )
    assert_rows(parsed.rows, [(1, "left", 1.5), (2, "only", None)])


def test_schemas_are_inferred_per_file(spark):
    schemas_df = infer_csv_schemas(
        files(
            spark,
            ',NA,"c,d"\n1,9223372036854775808,x\n2,"nan",\nshort\n',
            "h\n",
            "",
            b"\xf1",
        )
    )
    first_file_schema = [
        (1, 0, "Unnamed: 0", "bigint", 2, 0),
        (1, 1, "NA", "double", 2, 1),
        (1, 2, "c,d", "string", 2, 1),
    ]
    assert_rows(schemas_df, [*first_file_schema, (2, 0, "h", "double", 0, 0)])


def test_split_plain_lines_preserves_quotes_and_extra_commas(spark):
    lines_df = split_plain_lines(
        files(spark, 'head\r\n1,"a, b" \r\n\r\n,\n2', b"\xf1", "head"), ["id", "name"]
    )
    assert_rows(
        lines_df,
        [
            (1, "1", '"a, b" ', None),
            (1, None, None, None),
            (1, "2", None, "field_count"),
            (2, None, None, "not_utf8"),
        ],
    )


@pytest.mark.parametrize(
    ("document", "expected"),
    [
        (
            '{"d": {"items": [{"p": {"id": 1}}, {"p": {"id": "2"}}, {"p": {"id": 2.0}}]}}',
            [(True, "1"), (True, "2"), (True, "2.0")],
        ),
        (
            '{"d": {"items": [{}, null, 5, {"p": 3}, [{"p": {"id": 1}}], {"p": {"ID": 1}}]}}\n',
            [(True, None)] * 6,
        ),
        ('{"d": {"items": {"p": 1}}}', []),
        ('{"other": 1}', []),
        ("[1, 2]", []),
        ('{"d": {"items": [{"p": {"id": 1}}', [(False, None)]),
        ('{"d": {"items": [{"p": {"id": 1}}]}} trailing', [(False, None)]),
        ('{"d": {"items": [{"p": {"id": 1}}]}}, {}', [(False, None)]),
        ("{'d': {'items': [{}]}}", [(False, None)]),
        ("", [(False, None)]),
        (None, [(False, None)]),
    ],
)
def test_explode_json_array_uses_strict_parsing(spark, document, expected):
    assert_rows(
        explode_json_array(
            create_df(spark, "doc string", document), "doc", "d.items", {"id": "p.id"}
        ),
        expected,
    )


def test_read_workbooks_applies_schema_and_rejects_corrupt_files(spark, tmp_path):
    shared_strings = "<si><t>t</t></si><si><r><t>two </t></r><r><t>runs_x000D_</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    header = (
        build_text_cell("A1", "flag")
        + '<c r="B1" t="s"><v>0</v></c>'
        + build_text_cell("C1", "t")
        + build_text_cell("AA1", "x")
    )
    content = build_workbook(
        f"""<row r="1">{header}</row>
        <row r="2"><c r="A2" t="b"><v>1</v></c><c r="B2" t="s"><v>1</v></c><c r="AA2"><v>1.5E2</v></c></row>
        <row r="3"><c r="A3"/><c r="B3" t="s"><v>2</v></c></row>
        <row r="5">{build_text_cell("A5", "FALSE")}<c r="B5"><v>45474</v></c>{build_text_cell("AA5", "7")}</row>
        <row><c><v>0</v></c><c t="b"><v>0</v></c></row>
        <row r="7">{build_text_cell("A7", "1")}{build_text_cell("B7", " padded ")}</row>
        <row r="8">{build_text_cell("C8", "ignored")}</row>""",
        shared_strings,
    )
    (tmp_path / "good.xlsx").write_bytes(content)
    (tmp_path / "cut.xlsx").write_bytes(content[:300])
    (tmp_path / "torn.xlsx").write_bytes(
        build_workbook(
            f'<row r="1">{header}</row><row r="2">{header}</row><row', shared_strings
        )
    )
    valid_df, rejected_df = read_workbooks(
        spark,
        str(tmp_path),
        {"t": "string", "x": "double", "flag": "boolean", "absent": "bigint"},
    )
    expected = [
        (2, "two runs\r", 150.0, True),
        (5, "45474", None, False),
        (6, "false", None, False),
    ]
    expected += [(7, " padded ", None, None), (8, None, None, None)]
    assert_rows(valid_df.drop("file_id"), [(*row, None) for row in expected])
    assert sorted(
        row.file_id.rsplit("/", 1)[1] for row in rejected_df.collect() if row.reason
    ) == ["cut.xlsx", "torn.xlsx"]


def test_append_is_idempotent_and_rejects_key_violations(spark, tmp_path):
    table = JobOutput(spark, "test", str(tmp_path)).table(
        "stage", "people", PEOPLE.columns
    )

    def append_rows(*rows):
        return catalog.append_table(
            create_df(spark, "id bigint, name string", *rows), table, ["id"]
        )

    append_rows((1, None))
    assert_rows(append_rows((1, None), (2, "b")), [(1, None), (2, "b")])
    for invalid_rows in ([(1, "other"), (3, "c")], [(4, "d"), (4, "d")], [(None, "e")]):
        with pytest.raises(catalog.KeyViolation):
            append_rows(*invalid_rows)
    assert spark.table(table).count() == 2


def test_table_location_supports_relative_path_with_special_characters(spark, tmp_path):
    output_dir = tmp_path / "año 2025"
    table = JobOutput(spark, "test", os.path.relpath(output_dir)).table(
        "stage", "people", PEOPLE.columns
    )
    catalog.append_table(create_df(spark, "id bigint, name string", (1, "a")), table)
    assert_rows(spark.read.parquet(str(output_dir / "stage" / "people")), [(1, "a")])


def test_failed_reload_leaves_table_unchanged(spark, tmp_path):
    table = JobOutput(spark, "test", str(tmp_path / "out")).table(
        "stage", "people", PEOPLE.columns
    )

    def reload_table(filename, content):
        (tmp_path / filename).write_text(f"any,header\n{content}", encoding="utf-8")
        return reload_from_csv(spark, str(tmp_path / filename), table, ["id"])

    reload_table("first.csv", "1,a\n")
    assert_rows(reload_table("second.csv", "2,Ñuñoa\n"), [(2, "Ñuñoa")])
    with pytest.raises(catalog.KeyViolation):
        reload_table("repeated.csv", "3,a\n3,b\n")
    with pytest.raises(PySparkException):
        reload_table("untyped.csv", "three,a\n")
    assert_rows(spark.table(table), [(2, "Ñuñoa")])


def test_stage_is_recomputed_only_if_incomplete(spark, tmp_path):
    output = JobOutput(spark, "test", str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        output.stage(
            "numbers",
            lambda: spark.range(9).selectExpr(
                "if(id < 8, id, raise_error('stopped')) AS id"
            ),
        )
    assert output.stage("numbers", lambda: spark.range(3)).count() == 3
    assert output.stage("numbers", pytest.fail).count() == 3


def test_bind_inputs_rejects_changed_inputs(spark, tmp_path):
    output = JobOutput(spark, "test", str(tmp_path / "out"))
    write_table(tmp_path, PEOPLE, [{"id": 1}])
    output.bind_inputs([PEOPLE], str(tmp_path)).bind_inputs([PEOPLE], str(tmp_path))
    write_table(tmp_path, PEOPLE, [{"id": 1}, {"id": 2}])
    with pytest.raises(ValueError, match="other inputs"):
        output.bind_inputs([PEOPLE], str(tmp_path))
