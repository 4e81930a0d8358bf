"""Reshape DataFrames between wide and long formats."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions.numbers import is_finite
from tamiz.functions.sql import ident, quote_identifiers, literal
from tamiz.runtime import create_small_df


def to_long(
    df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    names_to: str = "variable",
    values_to: str = "value",
) -> DataFrame:
    """Unpivot ``value_cols`` into rows, keeping ``id_cols``. The value columns must share a common type."""
    return df.unpivot(
        quote_identifiers(id_cols), quote_identifiers(value_cols), names_to, values_to
    )


def finite_values(
    df: DataFrame, cols: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``cols`` to ``(id_cols..., variable, value)``, keeping only finite values."""
    doubles_df = df.selectExpr(
        *quote_identifiers(id_cols),
        *(f"double({ident(name)}) AS {ident(name)}" for name in cols),
    )
    return to_long(doubles_df, id_cols, cols).filter(is_finite("value"))


def evaluate_once(df: DataFrame, expr: str, out: str) -> DataFrame:
    """Add a column via a generator so it is evaluated once. Catalyst would inline a projection into every filter."""
    return df.selectExpr("*", f"explode_outer(array({expr})) AS {ident(out)}")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(dfs_by_label: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Union DataFrames, prepending a column with each row's source label."""
    return union_all(
        df.selectExpr(f"{literal(label)} AS {ident(out)}", "*")
        for label, df in dfs_by_label.items()
    )


def fill_missing_groups(
    summary_df: DataFrame,
    col: str,
    names: Sequence[str],
    zero_fill_cols: Sequence[str] = (),
) -> DataFrame:
    """Return a summary row for each of ``names``, filling missing groups with null, or 0 in ``zero_fill_cols``.

    ``summary_df`` must have at most one row per name.
    """
    groups_df = create_small_df(
        summary_df.sparkSession, [(name,) for name in names], f"{ident(col)} string"
    )
    joined_df = groups_df.join(F.broadcast(summary_df), col, "left")
    return joined_df.fillna(0, list(zero_fill_cols)) if zero_fill_cols else joined_df
