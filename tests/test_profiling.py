from itertools import product

import numpy as np
import pandas as pd

from tamiz.operators import consistency, profiling, segments, sketches
from tamiz.operators.correlation import correlation_matrix, pair_summary, trend_lines
from tests.support import INF, NAN, assert_rows, create_df

SCHEMA = "id int, t string, x double"
ROWS = [
    (4, "b", 0.0),
    (1, "b", -0.0),
    (2, "a", NAN),
    (3, "a", None),
    (5, None, 4.0),
    (6, "?", 4.0),
]


def test_profiles_count_nan_as_missing(spark):
    df = create_df(spark, SCHEMA, *ROWS)
    assert_rows(
        profiling.table_profile(df),
        [("id", 1, "int", 6, 6), ("t", 2, "string", 6, 5), ("x", 3, "double", 6, 4)],
    )
    assert_rows(profiling.null_counts(df), [("id", 0), ("t", 1), ("x", 2)])
    assert_rows(profiling.duplicate_count(df.drop("id")), [(6, 2, 3, 3)])


def test_rows_are_duplicates_only_if_all_columns_match(spark):
    # Synthetic strings that could collide with each other, or with null, once concatenated.
    strings = [
        None,
        "",
        " ",
        "a",
        "A",
        "aa",
        "null",
        "1F",
        "\x1f",
        "a\x1f",
        "\x1fa",
        "\x1b",
        "\x1b1F",
        "\x1b\x1f",
    ]
    rows = list(
        product(
            strings,
            strings,
            [None, 1, 11],
            [None, 1, 11],
            [None, True, False],
            [None, 0.5],
        )
    )
    df = create_df(
        spark,
        "s string, `t.u` string, i int, j bigint, flag boolean, x double",
        *rows,
        *rows[::7],
    )
    null_counts = [row.count(None) for row in rows + rows[::7]]
    assert_rows(
        profiling.duplicate_count(df),
        [
            (
                len(null_counts),
                len(rows[::7]),
                sum(null_counts),
                sum(map(bool, null_counts)),
            )
        ],
    )


def test_duplicate_count_respects_type_equality_semantics(spark):
    # The last two values are synthetic invalid UTF-8.
    df = create_df(spark, "b binary", b"a", b"A", None, b"\xfe", b"\xff")
    for expr, n_duplicates in [("b", 0), ("string(b)", 0), ("double(length(b))", 3)]:
        assert_rows(
            profiling.duplicate_count(df.selectExpr(f"{expr} AS c")),
            [(5, n_duplicates, 1, 1)],
        )
    case_insensitive_df = create_df(spark, "t string", "a", "A").selectExpr(
        "t COLLATE UTF8_LCASE AS t"
    )
    assert_rows(profiling.duplicate_count(case_insensitive_df), [(2, 1, 0, 0)])


def test_profiles_of_empty_table_have_one_row_per_column(spark):
    empty_df = create_df(spark, SCHEMA)
    assert_rows(profiling.duplicate_count(empty_df), [(0, 0, 0, 0)])
    assert_rows(profiling.describe_categorical(empty_df), [("t", 0, 0, 0, None, 0)])
    assert_rows(profiling.describe_numeric(empty_df, ["x"]), [("x", 0, *[None] * 7)])
    assert_rows(
        profiling.low_information_columns(empty_df.select("t")),
        [("t", 0, 0.0, True, False, False)],
    )
    assert_rows(correlation_matrix(empty_df, ["x"]), [("x", "x", 0, None)])
    assert_rows(
        consistency.columns_equal(empty_df, ["id", "x"]), [("id", "x", 0, 0, 0, True)]
    )
    assert_rows(sketches.approx_distinct_counts(empty_df.select("t")), [("t", 0, 0)])
    assert segments.crosstab_percent(empty_df, ["id"], "t").count() == 0


def test_numeric_summaries_match_pandas(spark):
    values = [1.0, 2.0, 4.0, 10.0, 10.0, 0.5]
    df = create_df(
        spark,
        "x double, same double, one double",
        *[(v, 0.1, None) for v in values],
        (INF, 0.1, 3.0),
    )
    count, *stats = pd.Series(values).describe().tolist()
    expected = [
        ("x", int(count), *stats),
        ("same", 7, 0.1, 0.0, *[0.1] * 5),
        ("one", 1, 3.0, None, *[3.0] * 5),
    ]
    assert_rows(profiling.describe_numeric(df), expected, abs_tol=0)


def test_top_values_break_ties_by_code_point(spark):
    df = create_df(spark, SCHEMA, *ROWS)
    assert_rows(profiling.describe_categorical(df), [("t", 5, 1, 3, "a", 2)])
    assert_rows(
        profiling.top_k_values(df, {"t": 2, "x": 1}),
        [("t", 1, "a", 2), ("t", 2, "b", 2), ("x", 1, "0.0", 2)],
    )


def test_frequency_table_distinguishes_null_from_literal_placeholder(spark):
    df = create_df(spark, SCHEMA, *ROWS)
    non_null_rows = [
        ("t", "a", False, 2, 33.33),
        ("t", "b", False, 2, 33.33),
        ("t", "?", False, 1, 16.67),
    ]
    assert_rows(
        profiling.frequency_table(df, ["t"], "?"),
        [*non_null_rows, ("t", "?", True, 1, 16.67)],
    )
    assert_rows(profiling.frequency_table(df, ["t"], "?", dropna=True), non_null_rows)


def test_distinct_profile_lists_only_first_values_of_high_cardinality_columns(spark):
    profile_df = profiling.distinct_profile(
        create_df(spark, SCHEMA, *ROWS), ["t", "x"], "id", threshold=2, sample=1
    )
    assert_rows(
        profile_df, [("t", 1, "b", 1, 3), ("x", 1, "0.0", 1, 2), ("x", 2, "4.0", 5, 2)]
    )


def test_levels_follow_the_requested_order(spark):
    df = create_df(
        spark,
        "n int, f string, l string",
        (10, "z", "odd"),
        (9, "z", "high"),
        (9, "a", None),
    )
    counts_df = profiling.ordered_counts(
        df, {"n": profiling.BY_VALUE, "f": profiling.BY_FREQUENCY, "l": ["low", "high"]}
    )
    sorted_counts = [
        ("n", "9", 1, 2),
        ("n", "10", 2, 1),
        ("f", "z", 1, 2),
        ("f", "a", 2, 1),
    ]
    assert_rows(
        counts_df,
        [*sorted_counts, ("l", "low", 1, 0), ("l", "high", 2, 1), ("l", "odd", 3, 1)],
    )


def test_dominant_value_threshold_is_inclusive(spark):
    flags_df = profiling.low_information_columns(
        create_df(spark, "t string", *"aaaab"), max_levels=1
    )
    assert_rows(flags_df, [("t", 2, 0.8, False, True, True)])


def test_reconciliation_skips_missing_totals(spark):
    df = create_df(
        spark,
        "id int, a int, b int, total double",
        (1, 1, 1, 2.0),
        (2, 1, None, 3.0),
        (3, 1, 1, NAN),
    )
    summary_df, mismatches_df = consistency.reconcile_total(
        df, ["a", "b"], "total", "id"
    )
    assert_rows(summary_df, [(2, 1, 1)])
    assert_rows(mismatches_df, [(2, 1, 3.0, -2.0)])


def test_indicator_totals_select_columns_by_prefix(spark):
    df = create_df(spark, "BA_a int, BA_b int, x int", (1, 0, 9), (1, 1, 9))
    assert_rows(consistency.indicator_totals(df, "BA_"), [("BA_a", 2), ("BA_b", 1)])
    assert consistency.indicator_totals(df, "NAC_").count() == 0


def test_segments_fill_missing_combinations_and_skip_null_keys(spark):
    df = create_df(
        spark,
        "r string, c string, y int",
        ("a", "x", 1),
        ("a", "x", 0),
        ("a", "z", 1),
        ("b", "x", None),
        (None, "x", 1),
    )
    expected_crosstab = [
        ("a", "x", 2, 200 / 3),
        ("a", "z", 1, 100 / 3),
        ("b", "x", 1, 100.0),
        ("b", "z", 0, 0.0),
    ]
    assert_rows(segments.crosstab_percent(df, ["r"], "c"), expected_crosstab)
    assert_rows(
        segments.group_rate(df, ["r", "c"], "y"),
        [("a", "x", 2, 1, 0.5), ("a", "z", 1, 1, 1.0)],
    )
    assert_rows(
        segments.pivot_mean(df, ["r"], "c", "y"), [("a", 0.5, 1.0), ("b", None, None)]
    )


def test_correlations_match_pandas_with_missing_values_and_large_offsets(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        rng.normal(size=(200, 3)).cumsum(axis=1) + [0, 1e7, 0], columns=list("abc")
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.1)
    df = create_df(
        spark, "a double, b double, c double", *pdf.itertuples(index=False, name=None)
    ).repartition(5)
    expected = [
        (a, b, len(pdf[[a, b]].dropna()), float(pdf.corr()[a][b]))
        for a in "abc"
        for b in "abc"
    ]
    assert_rows(correlation_matrix(df, list("abc")), expected, rel=1e-7)


def test_correlation_matrix_drops_incomplete_rows_or_propagates_nulls(spark):
    df = create_df(spark, "a int, b int", (1, 2), (2, 1), (3, None))

    def correlate_with_a(null_policy):
        return (
            correlation_matrix(df, ["a", "b"], null_policy)
            .filter("variable_a = 'a'")
            .drop("variable_a")
        )

    assert_rows(correlate_with_a("complete"), [("a", 2, 1.0), ("b", 2, -1.0)])
    assert_rows(correlate_with_a("propagate"), [("a", 3, 1.0), ("b", 2, None)])


def test_correlation_is_null_when_column_is_constant_over_complete_pairs(spark):
    df = create_df(
        spark, "x double, y double", (9.0, None), *[(0.1, float(y)) for y in range(50)]
    ).repartition(7)
    groups = {"all": "TRUE", "none": "y < 0"}
    assert_rows(
        pair_summary(df, ["x", "y"], groups),
        [("all", "x", "y", 50, None), ("none", "x", "y", 0, None)],
    )
    assert_rows(trend_lines(df, "y", ["x"]), [("x", 50, None, None, None)])
    assert_rows(trend_lines(df, "x", ["y"]), [("y", 50, 0.0, 0.1, None)])


def test_approx_distinct_counts_include_empty_strings_and_are_within_five_percent(
    spark,
):
    df = spark.range(200_000).selectExpr(
        "id", "if(id % 2 = 0, '', NULL) AS blank", "double('nan') AS nothing"
    )
    counts = {
        row.column_name: row[1:]
        for row in sketches.approx_distinct_counts(df).collect()
    }
    assert (counts["blank"], counts["nothing"]) == ((100_000, 1), (0, 0))
    assert abs(counts["id"][1] - 200_000) < 10_000


def test_approx_frequent_values_finds_heavy_hitters(spark):
    value_expr = "if(id % 100 = 0, '', if(id % 3 = 0, 'ñ😀', if(id % 203 = 1, 'rare', string(id))))"
    frequent_rows = sketches.approx_frequent_values(
        spark.range(300_000).selectExpr(f"{value_expr} AS t"), ["t"]
    ).collect()
    counts = {row.value_text: row.approx_count for row in frequent_rows}
    assert counts.keys() == {"", "ñ😀"}
    assert abs(counts[""] - 3000) <= 375 and abs(counts["ñ😀"] - 99_000) <= 375
