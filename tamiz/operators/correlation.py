"""Pearson correlations and linear trends, with pairwise deletion of missing values."""

from collections.abc import Mapping, Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions.numbers import finite_or_null
from tamiz.functions.sql import with_columns, ident, aliased_columns
from tamiz.operators.reshape import evaluate_once
from tamiz.operators.selection import drop_null_rows
from tamiz.runtime import create_small_df

# Rounding error can give a constant column a slightly positive variance, so detect constants by comparing min and max.
_PEARSON_EXPR = "if(x_varies AND y_varies AND x_var * y_var > 0, greatest(-1D, least(1D, cov / sqrt(x_var * y_var))), NULL)"


def correlation_matrix(
    df: DataFrame, cols: Sequence[str], nulls: str = "pairwise"
) -> DataFrame:
    """Return the full symmetric correlation matrix in long format. ``r`` is null if either column is constant.

    ``nulls`` controls how a missing value is handled: ``pairwise`` excludes its row from that column's correlations,
    ``complete`` excludes the row from all correlations, and ``propagate`` makes that column's correlations null.
    """
    if nulls not in ("pairwise", "complete", "propagate"):
        raise ValueError(f"Unknown treatment of nulls: {nulls}")
    input_df = drop_null_rows(df, cols) if nulls == "complete" else df
    r_expr = (
        f"if(n = {df.count()}, {_PEARSON_EXPR}, NULL)"
        if nulls == "propagate"
        else _PEARSON_EXPR
    )
    upper_triangle = _aggregate_moments(
        input_df, list(combinations_with_replacement(cols, 2))
    )
    symmetric_pairs = "array_distinct(array(named_struct('a', x_name, 'b', y_name), named_struct('a', y_name, 'b', x_name)))"
    return upper_triangle.selectExpr(
        f"inline({symmetric_pairs}) AS (variable_a, variable_b)",
        "n AS n_pairs",
        f"{r_expr} AS r",
    )


def pair_summary(
    df: DataFrame, cols: Sequence[str], groups: Mapping[str, str]
) -> DataFrame:
    """Correlate every pair of ``cols`` within each group. Groups are named SQL conditions and may overlap."""
    return _aggregate_moments(df, list(combinations(cols, 2)), groups).selectExpr(
        "group_name",
        "x_name AS variable_a",
        "y_name AS variable_b",
        "n AS n_pairs",
        f"{_PEARSON_EXPR} AS r",
    )


def trend_lines(df: DataFrame, target: str, cols: Sequence[str]) -> DataFrame:
    """Fit a simple least-squares regression of ``target`` on each column and report their correlation."""
    moments = _aggregate_moments(df, [(name, target) for name in cols])
    return with_columns(
        moments, slope="if(x_varies, try_divide(cov, x_var), NULL)"
    ).selectExpr(
        "x_name AS variable",
        "n AS n_rows",
        "slope",
        "y_mean - slope * x_mean AS intercept",
        f"{_PEARSON_EXPR} AS r",
    )


def _aggregate_moments(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    groups: Mapping[str, str] | None = None,
) -> DataFrame:
    """Aggregate moments for every group and ``(x, y)`` column pair, including combinations with no rows."""
    groups = groups or {"all": "TRUE"}
    cols = list(dict.fromkeys(name for pair in pairs for name in pair))
    value_exprs = ", ".join(finite_or_null(f"double({ident(name)})") for name in cols)
    membership_expr = (
        f"posexplode(array({', '.join(groups.values())})) AS (_group, _member)"
    )
    memberships = evaluate_once(df, f"array({value_exprs})", "_values").selectExpr(
        "_values", membership_expr
    )
    index_structs = ", ".join(
        f"struct({index}, {cols.index(x)}, {cols.index(y)})"
        for index, (x, y) in enumerate(pairs)
    )
    observations = (
        memberships.filter("_member")
        .selectExpr(
            "_group",
            "_values",
            f"inline(array({index_structs})) AS (couple, x_at, y_at)",
        )
        .selectExpr("_group", "couple", "_values[x_at] AS x", "_values[y_at] AS y")
        .filter("x IS NOT NULL AND y IS NOT NULL")
    )
    moments = observations.groupBy("_group", "couple").agg(
        *aliased_columns(
            n="count(*)",
            x_mean="avg(x)",
            y_mean="avg(y)",
            x_var="var_pop(x)",
            y_var="var_pop(y)",
            cov="covar_pop(x, y)",
            x_varies="min(x) < max(x)",
            y_varies="min(y) < max(y)",
        )
    )
    group_pairs = [
        (i, j, group, *pair)
        for i, group in enumerate(groups)
        for j, pair in enumerate(pairs)
    ]
    schema = "_group int, couple int, group_name string, x_name string, y_name string"
    broadcast_moments = F.broadcast(moments)
    return (
        create_small_df(df.sparkSession, group_pairs, schema)
        .join(broadcast_moments, ["_group", "couple"], "left")
        .fillna(0, ["n"])
    )
