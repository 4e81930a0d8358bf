import datetime

import pytest

from tamiz.operators import cleaning
from tests.support import INF, NAN, assert_rows, collect_column, create_df


def create_text_df(spark, *values):
    return create_df(spark, "t string", *values)


def test_text_is_normalized(spark):
    df = create_text_df(spark, "\xa0OPCIÓN\xa01\t", None)
    assert collect_column(cleaning.normalize_text(df, ["t"]), "t") == [
        "opción\xa01",
        None,
    ]
    assert collect_column(
        cleaning.normalize_text(df, ["t"], fold_spaces=True), "t"
    ) == ["opción 1", None]
    assert collect_column(cleaning.normalize_text(df, ["t"], strip=False), "t") == [
        "\xa0opción\xa01\t",
        None,
    ]


def test_missing_tokens_and_separators_are_replaced(spark):
    df = create_text_df(spark, "s/d", None, "a b/c")
    assert collect_column(cleaning.unify_missing(df, ["t"], ["s/d"], "?"), "t") == [
        "?",
        "?",
        "a b/c",
    ]
    assert collect_column(cleaning.unify_missing(df, ["t"], ["s/d"], None), "t") == [
        None,
        None,
        "a b/c",
    ]
    assert collect_column(cleaning.replace_separators(df, ["t"]), "t") == [
        "s_d",
        None,
        "a_b_c",
    ]


def test_unmapped_values_are_preserved_by_recode_and_nulled_by_map_values(spark):
    df = create_text_df(spark, "a", "b", "z", None)
    assert collect_column(cleaning.recode(df, {"t": {"a": "b", "b": "c"}}), "t") == [
        "b",
        "c",
        "z",
        None,
    ]
    assert collect_column(cleaning.map_values(df, "t", {"a": 7, "b": 7}, "n"), "n") == [
        7,
        7,
        None,
        None,
    ]


def test_numbers_are_coerced(spark):
    df = create_text_df(spark, "NO", " 3 ", "2.0", "-1.5", "nan", "1e30", None)
    assert collect_column(cleaning.coerce_numeric(df, ["t"]), "t") == [
        None,
        3.0,
        2.0,
        -1.5,
        None,
        1e30,
        None,
    ]
    assert collect_column(
        cleaning.coerce_numeric(df, ["t"], fill=0, as_int=True), "t"
    ) == [0, 3, 2, -1, 0, 0, 0]


def test_flags_of_any_type_are_cast_to_int(spark):
    df = create_df(
        spark,
        "b boolean, t string, d double",
        (True, "True", 1.0),
        (False, "False", 0.0),
        (None, None, NAN),
    )
    assert_rows(
        cleaning.flags_to_int(df, df.columns), [(1, 1, 1), (0, 0, 0), (0, 0, 0)]
    )
    assert cleaning.flags_to_int(df).dtypes == [
        ("b", "int"),
        ("t", "string"),
        ("d", "double"),
    ]


def test_fill_constant_replaces_null_and_nan(spark):
    assert collect_column(
        cleaning.fill_constant(
            create_df(spark, "`a.b` double", NAN, None, 2.0), {"a.b": 0}
        ),
        "a.b",
    ) == [0, 0, 2]


def test_impute_median_uses_interpolated_or_precomputed_median(spark):
    df = create_df(spark, "x double", 1.0, 2.0, 5.0, 10.9, None, INF)
    assert collect_column(cleaning.impute_median(df, "x"), "x") == [
        1,
        2,
        5,
        10.9,
        3.5,
        3.5,
    ]
    assert collect_column(cleaning.impute_median(df, "x", as_int=True), "x") == [
        1,
        2,
        5,
        10,
        3,
        3,
    ]
    assert collect_column(cleaning.impute_median(df, "x", median=7), "x")[-1] == 7
    assert collect_column(
        cleaning.impute_median(create_df(spark, "x double", None), "x"), "x"
    ) == [None]


@pytest.mark.parametrize("exact", [True, False])
def test_impute_group_median_skips_null_keys_and_all_null_groups(spark, exact):
    rows = [
        ("a", 1.0),
        ("a", 2.0),
        ("a", 9.0),
        ("a", NAN),
        ("b", None),
        (None, 4.0),
        (None, None),
    ]
    imputed_df = cleaning.impute_group_median(
        create_df(spark, "value string, n double", *rows), "n", ["value"], exact
    )
    assert_rows(imputed_df, [*rows[:3], ("a", 2.0), *rows[4:]])


def test_expiry_text_is_parsed_as_date(spark):
    df = cleaning.normalize_text(
        create_text_df(spark, "Hasta  Junio", "45474", "45473", "nan", "junio", "1e15"),
        ["t"],
    )
    serials_df = cleaning.coerce_numeric(
        cleaning.override_on_keywords(df, "t", ["hasta", "junio"], "45809"), ["t"]
    )
    assert collect_column(cleaning.clean_serial_dates(serials_df, "t", 45474), "t") == [
        45809,
        45474,
        None,
        None,
        None,
        1e15,
    ]
    dates = collect_column(
        cleaning.clean_serial_dates(serials_df, "t", 45474, as_date=True), "t"
    )
    assert dates == [
        datetime.date(2025, 6, 1),
        datetime.date(2024, 7, 1),
        None,
        None,
        None,
        None,
    ]


def test_only_null_labels_are_imputed(spark):
    df = create_df(
        spark,
        "label string, proof boolean",
        (None, True),
        (None, False),
        (None, None),
        ("no", True),
    )
    assert collect_column(
        cleaning.impute_label_by_rule(df, "label", "proof", "si", "no"), "label"
    ) == ["si", "no", "no", "no"]
