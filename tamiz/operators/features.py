"""Feature engineering on cleaned columns: binning, indicators and design matrices."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain, count
from string import Formatter
from typing import Any

from pyspark.sql import DataFrame

from tamiz.functions.binning import Bands
from tamiz.functions.sql import (
    all_of,
    with_columns,
    ident,
    is_in,
    literal,
    aliased_columns,
)
from tamiz.operators.quantiles import column_quantiles
from tamiz.operators.selection import drop_null_rows
from tamiz.runtime import collect_bounded

# Approximate maximum number of columns Spark can plan. ``write_indicator_csv`` has no such limit.
MAX_LEVELS = 10_000


def binarize(
    df: DataFrame,
    col: str,
    positive: Iterable[Any],
    out: str,
    values: tuple[Any, Any] = (1, 0),
) -> DataFrame:
    """Encode the ``positive`` levels as ``values[0]`` and everything else, including null, as ``values[1]``."""
    return with_columns(
        df,
        {
            out: f"if({is_in(ident(col), positive)}, {literal(values[0])}, {literal(values[1])})"
        },
    )


def bin_thresholds(df: DataFrame, col: str, bands: Bands, out: str) -> DataFrame:
    """Bin values by the thresholds in ``bands``. The first and last bins are unbounded."""
    return with_columns(df, {out: bands.label(ident(col))})


def bin_fixed(
    df: DataFrame, col: str, edges: Sequence[float], labels: Sequence[str], out: str
) -> DataFrame:
    """Assign values to right-closed bins; the first also includes its left edge. Out-of-range values map to null."""
    in_range = (
        f"{ident(col)} >= {literal(edges[0])} AND {ident(col)} <= {literal(edges[-1])}"
    )
    return with_columns(
        df,
        {out: f"if({in_range}, {Bands(edges[1:-1], labels).label(ident(col))}, NULL)"},
    )


def bin_quantile(
    df: DataFrame, col: str, labels: Sequence[str], out: str, exact: bool = True
) -> DataFrame:
    """Assign values to right-closed, equal-frequency bins. Ties share a bin, so some bins may be empty."""
    cut_points = column_quantiles(
        df, col, [i / len(labels) for i in range(1, len(labels))], exact
    )
    return (
        bin_thresholds(df, col, Bands(cut_points, labels), out)
        if cut_points
        else with_columns(df, {out: "string(NULL)"})
    )


def get_distinct_levels(df: DataFrame, col: str) -> list[Any]:
    """Return the sorted distinct non-null values of a categorical column."""
    distinct = df.selectExpr(ident(col)).filter(f"{ident(col)} IS NOT NULL").distinct()
    return sorted(
        row[0]
        for row in collect_bounded(distinct, MAX_LEVELS, f"levels in column {col}")
    )


def deduplicate_names(requested: Iterable[str], existing: Iterable[str]) -> list[str]:
    """Resolve name collisions with a suffix such as ``__2``. Case-insensitive, like Spark and many readers."""
    seen = {name.lower() for name in existing}
    names = []
    for name in requested:
        candidates = chain([name], (f"{name}__{suffix}" for suffix in count(2)))
        names.append(
            next(candidate for candidate in candidates if candidate.lower() not in seen)
        )
        seen.add(names[-1].lower())
    return names


def one_hot_encode(
    df: DataFrame, col: str, prefix: str, levels: Sequence[Any] | None = None
) -> DataFrame:
    """Replace a column with one 0/1 column per level, named ``prefix`` plus the level. Null is encoded as all zeros.

    Pass the training ``levels`` to get the same columns for new data. ``deduplicate_names`` resolves name collisions.
    """
    levels = get_distinct_levels(df, col) if levels is None else levels
    indicator_cols = deduplicate_names(
        (f"{prefix}{level}" for level in levels), df.columns
    )
    return with_columns(
        df,
        {
            name: f"int({ident(col)} <=> {literal(level)})"
            for name, level in zip(indicator_cols, levels)
        },
    ).drop(col)


def row_sum(df: DataFrame, cols: Iterable[str], out: str) -> DataFrame:
    """Sum columns row-wise, treating null as 0."""
    return with_columns(
        df, {out: " + ".join(f"coalesce({ident(name)}, 0)" for name in cols) or "0"}
    )


def age_report(
    df: DataFrame, birth_col: str, as_of: str, template: str, age: str, out: str
) -> DataFrame:
    """Add ``age``, the year of the SQL date ``as_of`` minus the birth year, and a formatted text column ``out``.

    ``template`` references columns in braces. The text is null if any referenced column is null.
    """
    concat_args = []
    for text, column, _, _ in Formatter().parse(template):
        concat_args += (
            [literal(text), f"string({ident(column)})"] if column else [literal(text)]
        )
    with_age = with_columns(df, {age: f"year({as_of}) - year({ident(birth_col)})"})
    return with_columns(with_age, {out: f"concat({', '.join(concat_args)})"})


def build_design_matrix(
    df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    factors: Mapping[str, Sequence[Any]] | None = None,
) -> DataFrame:
    """Build a numeric design matrix from complete rows: the label, the features, then ``<factor>=<level>`` indicators.

    ``factors`` lists each factor's levels, baseline first; the baseline gets no column. Rows with an unlisted level
    are dropped.
    """
    factors = factors or {}
    has_known_levels = all_of(
        is_in(ident(name), levels) for name, levels in factors.items()
    )
    valid_rows = drop_null_rows(df, [label_col, *feature_cols]).filter(has_known_levels)
    matrix = valid_rows.select(
        *aliased_columns(
            {c: f"double({ident(c)})" for c in [label_col, *feature_cols]}
        ),
        *map(ident, factors),
    )
    for name, levels in factors.items():
        matrix = one_hot_encode(matrix, name, f"{name}=", levels[1:])
    return matrix
