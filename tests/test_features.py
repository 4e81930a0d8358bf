import datetime

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tamiz.functions.binning import Bands
from tamiz.operators import features
from tamiz.operators.rules import (
    Rule,
    classify_by_lookup,
    classify_by_rules,
    rules_to_replacements,
)
from tests.support import NAN, assert_rows, collect_column, create_df

words = st.text("ab'", max_size=2)


def test_classify_by_rules_uses_first_matching_condition(spark):
    labelled_df = classify_by_rules(
        create_df(spark, "x int", 1, 5, None),
        [("x < 2", "low"), ("x < 9", "mid")],
        "other",
        "y",
    )
    assert collect_column(labelled_df, "y") == ["low", "mid", "other"]


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["equals"] * 4 + ["contains", "any", "keep", "odd"]),
            words,
            words,
        ),
        min_size=4,
    )
)
def test_classify_by_lookup_uses_matching_rule_with_lowest_id(spark, rule_specs):
    rules = [Rule(-index, *spec) for index, spec in enumerate(rule_specs)]
    values = ["", "a", "b", "'", "ab", "ba", "aa", "b'"]

    def get_expected_row(value):
        for rule in sorted(rules):
            matches = {
                "equals": value == rule.match_text,
                "contains": rule.match_text in value,
                "any": True,
                "keep": True,
            }
            if matches.get(rule.test):
                return value, rule.outcome + value * (rule.test == "keep"), rule.rule_id
        return value, None, None

    assert_rows(
        classify_by_lookup(
            create_df(spark, "t string", *values), "t", rules, "name", "rule"
        ),
        map(get_expected_row, values),
    )


def test_replacements_use_rule_with_lowest_id():
    assert rules_to_replacements(
        [Rule(2, "equals", "a", "late"), Rule(1, "equals", "a", "early")]
    ) == {"a": "early"}


def test_binarize_treats_null_as_negative(spark):
    assert collect_column(
        features.binarize(
            create_df(spark, "t string", "si", "x", None), "t", ["si"], "y"
        ),
        "y",
    ) == [1, 0, 0]


def test_fixed_bins_match_pandas(spark):
    ages = [16, 17, 29, 30, 36, 45, 85, 86, NAN]
    edges = [17, 29.5, 36, 45, 85]
    labels = list("abcd")
    expected = pd.cut(ages, edges, labels=labels, include_lowest=True)
    binned_df = features.bin_fixed(
        create_df(spark, "x double", *ages), "x", edges, labels, "y"
    )
    assert collect_column(binned_df, "y") == [
        None if pd.isna(label) else label for label in expected
    ]


def test_quantile_bins_match_pandas_and_allow_duplicate_edges(spark):
    values = [1, 2, 2, 3, 5, 8, 8, 13, 21]
    binned_df = features.bin_quantile(
        create_df(spark, "x int", *values), "x", list("abcd"), "y"
    )
    assert collect_column(binned_df, "y") == list(
        pd.qcut(values, 4, labels=list("abcd"))
    )
    tied_df = features.bin_quantile(
        create_df(spark, "x int", 1, 1, 1, 1, 2, None), "x", list("abcd"), "y"
    )
    assert collect_column(tied_df, "y") == ["a", "a", "a", "a", "d", None]
    assert collect_column(
        features.bin_quantile(create_df(spark, "x int", None), "x", list("ab"), "y"),
        "y",
    ) == [None]


def test_threshold_bins_are_open_ended(spark):
    binned_df = features.bin_thresholds(
        create_df(spark, "x int", -9, 35, 36, 999), "x", Bands((35, 65), "abc"), "y"
    )
    assert collect_column(binned_df, "y") == ["a", "a", "b", "c"]


def test_one_hot_disambiguates_levels_that_differ_only_in_case(spark):
    encoded_df = features.one_hot_encode(
        create_df(spark, "t string", "NO", "no", "a.b", None), "t", "RV_"
    )
    assert encoded_df.columns == ["RV_NO", "RV_a.b", "RV_no__2"]
    assert_rows(encoded_df, [(1, 0, 0), (0, 0, 1), (0, 1, 0), (0, 0, 0)])


def test_one_hot_ignores_levels_unseen_in_training(spark):
    assert_rows(
        features.one_hot_encode(
            create_df(spark, "t string", "a", "new"), "t", "", ["a", "b"]
        ),
        [(1, 0), (0, 0)],
    )


def test_one_hot_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="levels in column id"):
        features.one_hot_encode(spark.range(features.MAX_LEVELS + 1), "id", "id_")


def test_row_sum_treats_null_as_zero(spark):
    assert collect_column(
        features.row_sum(
            create_df(spark, "a int, b int", (1, None), (1, 1)), ["a", "b"], "s"
        ),
        "s",
    ) == [1, 2]


def test_age_is_calendar_year_difference(spark):
    people_df = create_df(
        spark,
        "name string, born date",
        ("Ana", datetime.date(2000, 12, 31)),
        ("Eva", None),
    )
    report_df = features.age_report(
        people_df, "born", "DATE '2001-01-01'", "{name}'s age: {age}.", "age", "line"
    )
    assert_rows(report_df.select("age", "line"), [(1, "Ana's age: 1."), (None, None)])


def test_design_matrix_drops_reference_levels_and_invalid_rows(spark):
    df = create_df(
        spark,
        "y int, x int, f string",
        (1, 2, "b"),
        (0, 3, "a"),
        (1, None, "a"),
        (1, 4, "z"),
        (None, 5, "a"),
    )
    matrix_df = features.build_design_matrix(df, "y", ["x"], {"f": ["a", "b", "c"]})
    assert matrix_df.columns == ["y", "x", "f=b", "f=c"]
    assert_rows(matrix_df, [(1.0, 2.0, 1, 0), (0.0, 3.0, 0, 0)])
