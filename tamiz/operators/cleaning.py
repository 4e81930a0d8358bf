"""Cleaning and imputation. All operators except the median-based ones are projections, so they also work on streams."""

import datetime
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from tamiz.functions.numbers import finite_or_null, parse_decimal, truncate_to_long
from tamiz.functions.sql import (
    all_not_null,
    with_columns,
    ident,
    is_in,
    literal,
    map_lookup,
)
from tamiz.functions.text import (
    contains_all,
    strip_and_lower,
    normalize_inline_whitespace,
    replace_with_underscores,
)
from tamiz.operators.joins import lookup
from tamiz.operators.quantiles import column_quantiles, quantiles
from tamiz.operators.selection import columns_of_kind

# Spreadsheet serial dates count days from this epoch. The maximum serial, 2,958,465, is 9999-12-31.
SERIAL_EPOCH = datetime.date(1899, 12, 30)
MAX_DATE_SERIAL = 2_958_465

# Lowercase string representations of a true flag.
TRUE_STRINGS = ("true", "1", "1.0")


def normalize_text(
    df: DataFrame, cols: Iterable[str], strip: bool = True, fold_spaces: bool = False
) -> DataFrame:
    """Lowercase text, optionally stripping Unicode whitespace and normalizing inline whitespace to plain spaces."""

    def normalize(expr: str) -> str:
        lowered = strip_and_lower(expr) if strip else f"lower({expr})"
        return normalize_inline_whitespace(lowered) if fold_spaces else lowered

    return with_columns(df, {name: normalize(ident(name)) for name in cols})


def unify_missing(
    df: DataFrame, cols: Iterable[str], tokens: Sequence[str], fill: str | None
) -> DataFrame:
    """Replace nulls and missing-value ``tokens`` with ``fill``, which may itself be null."""

    def replace_missing(expr: str) -> str:
        cleaned = f"if({is_in(expr, tokens)}, NULL, {expr})" if tokens else expr
        return f"coalesce({cleaned}, {literal(fill)})"

    return with_columns(df, {name: replace_missing(ident(name)) for name in cols})


def replace_separators(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace spaces and slashes with underscores."""
    return with_columns(
        df, {name: replace_with_underscores(ident(name)) for name in cols}
    )


def recode(df: DataFrame, mappings: Mapping[str, Mapping[Any, Any]]) -> DataFrame:
    """Replace exact matches using each column's mapping, without chaining. Unmapped values are unchanged."""
    return with_columns(
        df,
        {
            name: map_lookup(ident(name), mapping, ident(name))
            for name, mapping in mappings.items()
        },
    )


def map_values(
    df: DataFrame, col: str, mapping: Mapping[Any, Any], out: str
) -> DataFrame:
    """Map a column's values into ``out``. Unmapped values become null."""
    return with_columns(df, {out: map_lookup(ident(col), mapping)})


def coerce_numeric(
    df: DataFrame,
    cols: Sequence[str],
    fill: float | None = None,
    as_int: bool = False,
    strip: bool = True,
) -> DataFrame:
    """Cast string or numeric columns to finite doubles or truncated integers. Invalid values become ``fill``."""
    text_cols = [name for name in columns_of_kind(df, "text") if name in cols]
    df = normalize_text(df, text_cols) if strip else df
    numeric_exprs = {
        c: (
            parse_decimal(ident(c))
            if c in text_cols
            else finite_or_null(f"double({ident(c)})")
        )
        for c in cols
    }
    df = with_columns(
        df,
        {
            name: truncate_to_long(expr) if as_int else expr
            for name, expr in numeric_exprs.items()
        },
    )
    return df if fill is None else fill_constant(df, dict.fromkeys(cols, fill))


def flags_to_int(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Convert boolean, numeric or string flags to 1 and 0; null becomes 0. Defaults to all boolean columns."""
    boolean_cols = columns_of_kind(df, "flag")

    def is_set(name: str) -> str:
        return (
            ident(name)
            if name in boolean_cols
            else is_in(f"lower(string({ident(name)}))", TRUE_STRINGS)
        )

    return with_columns(
        df,
        {
            name: f"if({is_set(name)}, 1, 0)"
            for name in (boolean_cols if cols is None else cols)
        },
    )


def fill_constant(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Replace null and NaN with a constant per column."""
    return df.fillna({ident(name): value for name, value in values.items()})


def column_median(df: DataFrame, col: str, exact: bool = True) -> float | None:
    """Return the median of a column's finite values, or None if there are none."""
    return next(iter(column_quantiles(df, col, [0.5], exact)), None)


def impute_median(
    df: DataFrame,
    col: str,
    as_int: bool = False,
    median: float | None = None,
    exact: bool = True,
) -> DataFrame:
    """Impute missing values with the column's median, or with a precomputed ``median``."""
    if as_int:
        df = with_columns(
            df, {col: f"if({truncate_to_long(ident(col))} IS NULL, NULL, {ident(col)})"}
        )
    if median is None:
        median = column_median(df, col, exact)
    imputed_expr = f"double(coalesce({finite_or_null(ident(col))}, {literal(median)}))"
    return with_columns(
        df, {col: truncate_to_long(imputed_expr) if as_int else imputed_expr}
    )


def impute_group_median(
    df: DataFrame, col: str, by: Sequence[str], exact: bool = True
) -> DataFrame:
    """Impute missing values with the group median, or null if the group has a null key or no finite values."""
    medians = quantiles(df.filter(all_not_null(by)), col, {"_median": 0.5}, by, exact)
    imputed = with_columns(
        lookup(df, medians, by),
        {col: f"coalesce({finite_or_null(ident(col))}, _median)"},
    )
    return imputed.drop("_median")


def override_on_keywords(
    df: DataFrame, col: str, keywords: Iterable[str], value: str
) -> DataFrame:
    """Replace strings that contain all the ``keywords`` with ``value``."""
    return with_columns(
        df,
        {
            col: f"if({contains_all(ident(col), keywords)}, {literal(value)}, {ident(col)})"
        },
    )


def clean_serial_dates(
    df: DataFrame, col: str, minimum: float, as_date: bool = False
) -> DataFrame:
    """Set spreadsheet serial dates below ``minimum`` to null and optionally convert the rest to dates."""
    serial = finite_or_null(ident(col))
    value_expr = serial
    if as_date:
        value_expr = f"if(abs({serial}) <= {MAX_DATE_SERIAL}, date_add({literal(SERIAL_EPOCH)}, int(floor({serial}))), NULL)"
    return with_columns(
        df, {col: f"if({serial} >= {literal(minimum)}, {value_expr}, NULL)"}
    )


def impute_label_by_rule(
    df: DataFrame, label: str, evidence: str, yes: str, no: str
) -> DataFrame:
    """Fill null labels with ``yes`` where the SQL condition ``evidence`` holds, else ``no``. Keep existing labels."""
    return with_columns(
        df,
        {
            label: f"coalesce({ident(label)}, if({evidence}, {literal(yes)}, {literal(no)}))"
        },
    )
