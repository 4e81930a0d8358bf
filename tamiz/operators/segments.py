"""Counts and rates by segment. Rows with a null segment key are excluded."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame

from tamiz.functions.sql import (
    all_not_null,
    with_columns,
    ident,
    quote_identifiers,
    literal,
    aliased_columns,
)
from tamiz.operators.features import get_distinct_levels
from tamiz.operators.joins import skew_aware_join
from tamiz.operators.ordering import with_row_numbers
from tamiz.runtime import checkpoint


def crosstab_counts(
    df: DataFrame, row_keys: Sequence[str], col: str, weight: str = "1L"
) -> DataFrame:
    """Cross-tabulate ``row_keys`` against every level of ``col``, filling missing combinations with 0."""
    return crosstab_percent(df, row_keys, col, weight).drop("pct")


def crosstab_percent(
    df: DataFrame, row_keys: Sequence[str], col: str, weight: str = "1L"
) -> DataFrame:
    """Return ``crosstab_counts`` with row percentages, weighting each input row by ``weight``.

    Levels are indexed in Spark and each crosstab row is exploded over the indices, so there is no cardinality limit.
    """
    keys = [*row_keys, col]
    counts_df = checkpoint(
        df.filter(all_not_null(keys))
        .groupBy(*quote_identifiers(keys))
        .agg(*aliased_columns(n_rows=f"sum({weight})"))
    )
    levels_df = with_row_numbers(
        counts_df.select(ident(col)).distinct(), [col], "_level"
    )
    row_totals_df = counts_df.groupBy(*quote_identifiers(row_keys)).agg(
        *aliased_columns(_total="sum(n_rows)")
    )
    grid_df = row_totals_df.selectExpr(
        "*", f"explode(sequence(1L, {levels_df.count()}L)) AS _level"
    )
    dense_df = skew_aware_join(grid_df, levels_df, ["_level"], "inner").join(
        counts_df, keys, "left"
    )
    zero_filled_df = with_columns(dense_df, n_rows="coalesce(n_rows, 0)")
    return zero_filled_df.selectExpr(
        *quote_identifiers(keys), "n_rows", "100D * n_rows / _total AS pct"
    )


def group_rate(
    df: DataFrame, keys: Sequence[str], target: str, weight: str = "1L"
) -> DataFrame:
    """Return the non-null count, positive count and ``rate`` of a 0/1 target per segment. Supports streaming."""
    n_rows = f"sum({weight})"
    n_positive = f"sum({weight} * {ident(target)})"
    return (
        df.filter(all_not_null([*keys, target]))
        .groupBy(*quote_identifiers(keys))
        .agg(
            *aliased_columns(
                n_rows=n_rows, n_positive=n_positive, rate=f"{n_positive} / {n_rows}"
            )
        )
    )


def pivot_mean(
    df: DataFrame,
    row_keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    levels: Sequence[Any] | None = None,
) -> DataFrame:
    """Group by ``row_keys``, pivot on ``pivot_col`` and average ``value_col``. Empty cells are null."""
    levels = get_distinct_levels(df, pivot_col) if levels is None else levels
    mean_exprs = {
        str(
            level
        ): f"avg({ident(value_col)}) FILTER (WHERE {ident(pivot_col)} = {literal(level)})"
        for level in levels
    }
    grouped = df.filter(all_not_null(row_keys)).groupBy(*quote_identifiers(row_keys))
    return grouped.agg(*aliased_columns(mean_exprs, _rows="count(*)")).drop("_rows")
