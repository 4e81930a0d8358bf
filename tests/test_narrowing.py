from itertools import product

from tamiz.operators.narrowing import pack_columns, unpack_columns
from tamiz.plans import flights
from tamiz.plans.tables import FLIGHT_SURVEYS
from tests.support import NAN, assert_rows, create_df, write_table


def round_trip(df, keep=()):
    return unpack_columns(pack_columns(df, keep), dict(df.dtypes))


def test_round_trip_preserves_schema_and_values(spark):
    # Synthetic strings that resemble the delimiter, an escape sequence or null.
    strings = [
        None,
        "",
        " ",
        "null",
        "Ñ😀\r\n\0",
        "\x1f",
        "a\x1fb",
        "\x1b",
        "\x1b1F",
        "a\x1b",
    ]
    rows = list(
        product(
            strings,
            [None, -(2**63), 2**63 - 1],
            [None, NAN],
            [None, True, False],
            [None, 7],
            strings,
        )
    )
    df = create_df(
        spark, "`a.b` string, n bigint, x double, flag boolean, id int, t string", *rows
    )
    assert pack_columns(df, keep=["id"]).columns == ["x", "id", "_cells"]
    for keep in ([], ["id"], df.columns):
        assert round_trip(df, keep).dtypes == df.dtypes
        assert_rows(round_trip(df, keep), rows)
    assert_rows(
        round_trip(create_df(spark, "t string", *strings)),
        [(text,) for text in strings],
    )
    assert round_trip(df.limit(0)).count() == 0


def test_round_trip_preserves_invalid_utf8_bytes(spark):
    # Synthetic invalid UTF-8 sequences.
    rows = [(b"caf\xe9",), (b"\xff",), (b"\xf0\x1f",), (b"\xed\xa0\x80",)]
    df = create_df(spark, "b binary", *rows).selectExpr("string(b) AS t")
    assert_rows(round_trip(df).selectExpr("binary(t)"), rows)


def test_empty_survey_returns_full_correlation_matrix(spark, tmp_path):
    write_table(tmp_path, FLIGHT_SURVEYS, [])
    assert flights.survey_clean(spark, str(tmp_path)).count() == 0
    assert_rows(
        flights.survey_service_correlations(spark, str(tmp_path)).select(
            "n_pairs", "r"
        ),
        [(0, None)] * 225,
    )
