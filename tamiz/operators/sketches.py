"""Single-pass approximations for tables too large for exact aggregation. Only fixed-size sketches are shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tamiz.functions.sql import with_columns, ident, literal, aliased_columns
from tamiz.operators.reshape import fill_missing_groups, to_long
from tamiz.operators.selection import nan_to_null

# 2**14 HyperLogLog registers give a standard error below 1%.
_REGISTER_BITS = 14

# A frequent-items sketch with m counters has an error below 4 / m of the row count.
_COUNTERS_PER_ERROR = 4


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's approximate distinct count and exact non-null count."""
    # Hash first to give all columns a common type and to count empty strings, which the sketch would skip.
    hash_exprs = {
        name: f"if({ident(name)} IS NULL, NULL, xxhash64({ident(name)}))"
        for name in df.columns
    }
    long_df = to_long(
        with_columns(nan_to_null(df), hash_exprs), [], df.columns, "column_name"
    ).filter("value IS NOT NULL")
    estimate_expr = f"hll_sketch_estimate(hll_sketch_agg(value, {_REGISTER_BITS}))"
    estimates_df = long_df.groupBy("column_name").agg(
        *aliased_columns(n_filled="count(*)", approx_distinct=estimate_expr)
    )
    return fill_missing_groups(
        estimates_df, "column_name", df.columns, ["n_filled", "approx_distinct"]
    )


def approx_frequent_values(
    df: DataFrame, cols: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Return all values with a frequency of at least ``support``, and none below ``support / 2``.

    Frequencies are relative to each column's non-null count and have an error of at most ``support / 8``.
    """
    n_counters = math.ceil(_COUNTERS_PER_ERROR / (support / 8))
    n_candidates = math.ceil(2 / support)
    strings_df = df.select(
        *aliased_columns({name: f"string({ident(name)})" for name in cols})
    )
    long_df = to_long(strings_df, [], cols, "column_name", "value_text").filter(
        "value_text IS NOT NULL"
    )
    top_k_df = long_df.groupBy("column_name").agg(
        *aliased_columns(
            n_filled="count(*)",
            top=f"approx_top_k(value_text, {n_candidates}, {n_counters})",
        )
    )
    candidates_df = top_k_df.selectExpr(
        "column_name", "inline(top) AS (value_text, approx_count)", "n_filled"
    )
    return candidates_df.filter(f"approx_count >= {literal(0.75 * support)} * n_filled")
