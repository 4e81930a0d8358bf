"""Column selection, row filtering and deduplication."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

from tamiz.functions.numbers import finite_or_null
from tamiz.functions.sql import (
    any_of,
    with_columns,
    ident,
    quote_identifiers,
    column_list_sql,
    literal,
    aliased_columns,
)
from tamiz.functions.text import is_informative
from tamiz.operators.joins import broadcast_if_small, skew_aware_join
from tamiz.runtime import checkpoint

TYPES_BY_KIND = {"number": NumericType, "text": StringType, "flag": BooleanType}


def columns_of_kind(df: DataFrame, *kinds: str) -> list[str]:
    """Return the names of columns of the given kinds (``number``, ``text`` or ``flag``), in schema order."""
    types = tuple(TYPES_BY_KIND[kind] for kind in kinds)
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def floating_columns(df: DataFrame) -> list[str]:
    """Return the names of float and double columns, which can contain NaN."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (FloatType, DoubleType))
    ]


def select_columns(
    df: DataFrame, names: Sequence[str] = (), prefix: str | None = None
) -> DataFrame:
    """Select the named columns, followed by any others whose name starts with ``prefix``."""
    prefixed_cols = [
        name
        for name in df.columns
        if prefix is not None and name.startswith(prefix) and name not in names
    ]
    return df.selectExpr(*quote_identifiers([*names, *prefixed_cols]))


def select_by_type(df: DataFrame, kind: str, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, followed by all other columns of the given ``kind``."""
    return select_columns(
        df, [*keep, *(name for name in columns_of_kind(df, kind) if name not in keep)]
    )


def drop_columns(
    df: DataFrame, names: Iterable[str] = (), positions: Iterable[int] = ()
) -> DataFrame:
    """Drop columns by name or 0-based position. Names not in the schema are ignored."""
    cols_to_drop = [*names, *(df.columns[position] for position in positions)]
    return df.drop(*cols_to_drop)


def snake_case_columns(
    df: DataFrame, overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Lowercase column names and replace spaces with underscores, then apply the renames in ``overrides``."""
    names = (name.lower().replace(" ", "_") for name in df.columns)
    return df.toDF(*((overrides or {}).get(name, name) for name in names))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Adding zero also normalises -0.0 to 0.0."""
    return with_columns(
        df,
        {
            c: f"if(isnan({ident(c)}), NULL, {ident(c)} + 0F)"
            for c in floating_columns(df)
        },
    )


def non_finite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null."""
    return with_columns(
        df, {name: finite_or_null(ident(name)) for name in floating_columns(df)}
    )


def missing_value_conditions(
    df: DataFrame, cols: Sequence[str] | None = None
) -> dict[str, str]:
    """Map each column to a SQL condition that matches null, NaN and infinite values."""
    float_cols = set(floating_columns(df))
    return {
        c: f"{finite_or_null(ident(c)) if c in float_cols else ident(c)} IS NULL"
        for c in cols or df.columns
    }


def filter_rows(
    df: DataFrame, predicate: str | Column, keep_unknown: bool = False
) -> DataFrame:
    """Keep rows where ``predicate`` is true. With ``keep_unknown``, also keep rows where it evaluates to null."""
    if not keep_unknown:
        return df.filter(predicate)
    return df.filter(
        f"({predicate}) IS NOT FALSE"
        if isinstance(predicate, str)
        else ~predicate.eqNullSafe(False)
    )


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in ``subset``, which defaults to all columns."""
    return df.filter(f"NOT {any_of(missing_value_conditions(df, subset).values())}")


def rows_with_null(df: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """Return the key, ``missing_columns`` and ``n_missing`` for each row with missing values."""
    conditions = missing_value_conditions(df, cols)
    missing_name_exprs = ", ".join(
        f"if({cond}, {literal(name)}, NULL)" for name, cond in conditions.items()
    )
    return df.filter(any_of(conditions.values())).select(
        ident(key),
        *aliased_columns(
            missing_columns=f"concat_ws(',', {missing_name_exprs})",
            n_missing=" + ".join(f"int({cond})" for cond in conditions.values()),
        ),
    )


def filter_informative(
    df: DataFrame, col: str, excluded_values: Iterable[str], strip: bool = True
) -> DataFrame:
    """Keep rows where ``col`` is neither missing nor in ``excluded_values`` (case-insensitive)."""
    return df.filter(is_informative(ident(col), excluded_values, strip))


def dedupe_rows(df: DataFrame, position: str | None = None) -> DataFrame:
    """Drop duplicate rows. The ``position`` column is excluded from the comparison and its minimum is kept."""
    if position is None:
        return df.distinct()
    key_cols = [name for name in df.columns if name != position]
    deduped_df = df.groupBy(*quote_identifiers(key_cols)).agg(
        *aliased_columns({position: f"min({ident(position)})"})
    )
    return select_columns(deduped_df, df.columns)


def dedupe_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    last: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Keep the first or last row per key, treating null keys as equal. ``count_as`` adds a group size column.

    Uses an aggregation rather than a window, so each task shuffles only one row per key, even for skewed keys.
    """
    count_agg = {count_as: "count(*)"} if count_as else {}
    row_expr = f"{'max_by' if last else 'min_by'}(struct({column_list_sql(df.columns)}), struct({column_list_sql(order_by)}))"
    return (
        df.groupBy(*quote_identifiers(keys))
        .agg(*aliased_columns(count_agg, _row=row_expr))
        .select("_row.*", *quote_identifiers(count_agg))
    )


def search_with_count(
    df: DataFrame,
    col: str,
    search_values_df: DataFrame,
    result_cols: Sequence[str],
    out: str = "n_found",
) -> tuple[DataFrame, DataFrame]:
    """Run a batch of equality lookups for the values in column ``col`` of ``search_values_df``.

    Returns two DataFrames: the matching rows with their match counts, and the match count per non-null search value.
    """
    quoted_col = ident(col)
    tagged_df = search_values_df.selectExpr(quoted_col, "TRUE AS _sought").unionByName(
        df.selectExpr(quoted_col, "FALSE AS _sought")
    )
    counts_df = tagged_df.groupBy(quoted_col).agg(
        *aliased_columns({out: "count_if(NOT _sought)"}, _sought="max(_sought)")
    )
    counts_df = checkpoint(
        counts_df.filter(f"_sought AND {quoted_col} IS NOT NULL").drop("_sought")
    )
    return (
        skew_aware_join(
            select_columns(df, [col, *result_cols]),
            broadcast_if_small(counts_df),
            [col],
            "inner",
        ),
        counts_df,
    )


def head(
    df: DataFrame, n: int, order_by: Sequence[str], out: str = "ordinal"
) -> DataFrame:
    """Return the first ``n`` rows sorted ascending by ``order_by``, prepending a 1-based row number column."""
    entry_expr = f"struct(struct({column_list_sql(order_by)}) AS place, struct({column_list_sql(df.columns)}) AS content)"
    preview_df = (
        df.orderBy(*quote_identifiers(order_by))
        .limit(n)
        .selectExpr(f"sort_array(collect_list({entry_expr})) AS entries")
    )
    return preview_df.selectExpr("posexplode(entries)").selectExpr(
        f"pos + 1 AS {ident(out)}", "col.content.*"
    )
