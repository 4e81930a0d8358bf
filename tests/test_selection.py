from pyspark.sql import functions as F

from tamiz.operators import selection
from tamiz.operators.reshape import fill_missing_groups, to_long
from tests.support import INF, NAN, assert_rows, collect_column, create_df

SCHEMA = "id bigint, `Review Rating` double, `a.b` string, flag boolean"


def test_selects_columns_by_name_prefix_type_or_position(spark):
    df = create_df(spark, SCHEMA)
    assert selection.select_columns(df, ["flag"], prefix="a.").columns == [
        "flag",
        "a.b",
    ]
    assert selection.select_by_type(df, "number").columns == ["id", "Review Rating"]
    assert selection.select_by_type(df, "flag", keep=["id"]).columns == ["id", "flag"]
    assert selection.drop_columns(df, ["a.b", "absent"], positions=[0]).columns == [
        "Review Rating",
        "flag",
    ]
    assert selection.snake_case_columns(df, {"a.b": "ab"}).columns == [
        "id",
        "review_rating",
        "ab",
        "flag",
    ]


def test_filter_optionally_keeps_rows_with_null_predicate(spark):
    df = create_df(spark, "x int", 1, 2, None)
    assert collect_column(selection.filter_rows(df, "x != 1"), "x") == [2]
    assert collect_column(
        selection.filter_rows(df, "x != 1", keep_unknown=True), "x"
    ) == [2, None]
    assert collect_column(
        selection.filter_rows(df, F.col("x") != 1, keep_unknown=True), "x"
    ) == [2, None]


def test_complete_and_incomplete_rows_are_complementary(spark):
    df = create_df(
        spark,
        SCHEMA,
        (1, 1.0, "", True),
        (2, NAN, None, True),
        (3, INF, "x", False),
        (4, 2.0, "x", None),
    )
    assert collect_column(selection.drop_null_rows(df), "id") == [1]
    assert collect_column(selection.drop_null_rows(df, ["a.b"]), "id") == [1, 3, 4]
    incomplete_df = selection.rows_with_null(df, df.columns, "id")
    assert_rows(
        incomplete_df,
        [(2, "Review Rating,a.b", 2), (3, "Review Rating", 1), (4, "flag", 1)],
    )


def test_filter_informative_optionally_strips_whitespace(spark):
    df = create_df(spark, "t string", "NO", " no", "yes", None)
    assert collect_column(selection.filter_informative(df, "t", ["no"]), "t") == ["yes"]
    assert collect_column(
        selection.filter_informative(df, "t", ["no"], strip=False), "t"
    ) == [" no", "yes"]


def test_dedupe_keeps_first_row_by_default_and_treats_nulls_as_equal(spark):
    df = create_df(
        spark,
        "id int, k string, v string",
        (3, "a", "x"),
        (1, "a", "x"),
        (2, None, "y"),
        (4, None, "z"),
    )
    assert selection.dedupe_rows(df.drop("id")).count() == 3
    assert_rows(
        selection.dedupe_rows(df, position="id"),
        [(1, "a", "x"), (2, None, "y"), (4, None, "z")],
    )
    assert_rows(
        selection.dedupe_by_key(df, ["k"], ["id"], count_as="n"),
        [(1, "a", "x", 2), (2, None, "y", 2)],
    )
    assert_rows(
        selection.dedupe_by_key(df, ["k"], ["id"], last=True),
        [(3, "a", "x"), (4, None, "z")],
    )


def test_search_counts_zero_for_unmatched_keys_and_ignores_nulls(spark):
    people_df = create_df(
        spark, "town string, id int", ("a", 1), ("a", 2), ("A", 3), (None, 4)
    )
    matched_df, counts_df = selection.search_with_count(
        people_df, "town", create_df(spark, "town string", "a", "a", "z", None), ["id"]
    )
    assert_rows(matched_df, [("a", 1, 2), ("a", 2, 2)])
    assert_rows(counts_df, [("a", 2), ("z", 0)])


def test_head_returns_first_rows_with_row_numbers(spark):
    df = spark.range(100).selectExpr("99 - id AS x").repartition(5)
    assert_rows(selection.head(df, 3, ["x"]), [(1, 0), (2, 1), (3, 2)])
    assert selection.head(df.filter("x < 0"), 3, ["x"]).count() == 0


def test_unpivot_preserves_nulls_and_missing_groups_are_filled(spark):
    long_df = to_long(
        create_df(spark, "id int, a int, b int", (1, 2, None)), ["id"], ["a", "b"]
    )
    assert_rows(long_df, [(1, "a", 2), (1, "b", None)])
    assert_rows(
        fill_missing_groups(long_df, "variable", ["a", "c"], ["id"]),
        [("a", 1, 2), ("c", 0, None)],
    )
