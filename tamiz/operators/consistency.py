"""Cross-column consistency checks."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from tamiz.functions.numbers import is_decimal, is_finite, percent
from tamiz.functions.sql import (
    with_columns,
    ident,
    quote_identifiers,
    literal,
    aliased_columns,
)
from tamiz.functions.text import strip_and_lower
from tamiz.operators.features import row_sum
from tamiz.operators.reshape import union_with_labels, to_long
from tamiz.operators.selection import dedupe_by_key, filter_informative, select_columns
from tamiz.runtime import create_small_df


def columns_equal(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compare every pair of ``cols`` for equality in a single scan. A null on either side counts as a mismatch."""
    struct_exprs = ", ".join(
        f"struct({literal(a)} AS column_a, {literal(b)} AS column_b,"
        f" count(*) AS n_rows, count_if({ident(a)} = {ident(b)}) AS n_equal)"
        for a, b in combinations(cols, 2)
    )
    counts = df.selectExpr(f"array({struct_exprs}) AS entries").selectExpr(
        "inline(entries)"
    )
    return with_columns(
        counts, n_mismatch="n_rows - n_equal", all_equal="n_rows = n_equal"
    )


def reconcile_total(
    df: DataFrame,
    part_cols: Sequence[str],
    total_col: str,
    key: str,
    out: str = "parts_sum",
) -> tuple[DataFrame, DataFrame]:
    """Compare ``total_col`` with the sum of ``part_cols`` for rows with a finite total.

    Returns a single-row summary of counts, and the mismatched rows with ``difference`` (sum minus recorded total).
    """
    compared = row_sum(df.filter(is_finite(ident(total_col))), part_cols, out).select(
        *quote_identifiers([key, out]),
        *aliased_columns(
            recorded_total=ident(total_col),
            difference=f"{ident(out)} - {ident(total_col)}",
        ),
    )
    summary = compared.select(
        *aliased_columns(
            n_checked="count(*)",
            n_matching="count_if(difference = 0)",
            n_mismatching="count_if(difference != 0)",
        )
    )
    return summary, compared.filter("difference != 0")


def positive_counts_by_cohort(
    df: DataFrame, cohorts: Mapping[str, str], conditions: Mapping[str, str]
) -> DataFrame:
    """Count the rows in each cohort that satisfy each condition. Both arguments map names to SQL predicates."""
    struct_exprs = ", ".join(
        f"struct({literal(cohort)} AS cohort, {literal(name)} AS column_name,"
        f" count_if({in_cohort}) AS n_cohort, count_if(({in_cohort}) AND ({condition})) AS n_positive)"
        for cohort, in_cohort in cohorts.items()
        for name, condition in conditions.items()
    )
    counts = df.selectExpr(f"array({struct_exprs}) AS entries").selectExpr(
        "inline(entries)"
    )
    return with_columns(counts, pct=percent("n_positive", "n_cohort"))


def contradiction_report(
    df: DataFrame,
    label_col: str,
    condition: str,
    evidence: Mapping[str, Sequence[str]],
    order_by: Sequence[str],
) -> DataFrame:
    """Find rows that match ``condition`` but contain evidence; ``evidence`` maps columns to the values to ignore.

    Returns the first row per evidence column, value and label, with the group's row count in ``n_rows``.
    """

    def find_contradictions(column: str, ignored_values: Sequence[str]) -> DataFrame:
        contradictions = filter_informative(
            df.filter(condition), column, ignored_values
        )
        return dedupe_by_key(
            contradictions, [column, label_col], order_by, count_as="n_rows"
        )

    return union_with_labels(
        {
            column: find_contradictions(column, ignored_values)
            for column, ignored_values in evidence.items()
        },
        "evidence",
    )


def count_non_numeric_values(df: DataFrame, col: str) -> DataFrame:
    """Count each lowercased, stripped value of a string column that is neither missing nor a decimal number."""
    normalized = df.selectExpr(f"{strip_and_lower(ident(col))} AS value_text")
    non_numeric = normalized.filter(
        f"value_text != 'nan' AND NOT {is_decimal('value_text')}"
    )
    return non_numeric.groupBy("value_text").agg(*aliased_columns(n_rows="count(*)"))


def indicator_totals(df: DataFrame, prefix: str) -> DataFrame:
    """Sum each 0/1 column whose name starts with ``prefix``. The result is empty if no column matches."""
    indicator_cols = select_columns(df, prefix=prefix).columns
    if not indicator_cols:
        return create_small_df(
            df.sparkSession, [], "indicator_name string, n_rows bigint"
        )
    totals = df.select(
        *aliased_columns(
            {name: f"coalesce(sum({ident(name)}), 0)" for name in indicator_cols}
        )
    )
    return to_long(totals, [], indicator_cols, "indicator_name", "n_rows")
