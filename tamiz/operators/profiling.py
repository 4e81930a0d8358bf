"""Data profiling operators. Each one processes all of its columns in a single scan."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions.numbers import percent
from tamiz.functions.sql import (
    array_literal,
    with_columns,
    case_when,
    ident,
    quote_identifiers,
    is_in,
    literal,
    map_lookup,
    aliased_columns,
)
from tamiz.operators.narrowing import pack_columns, packable_columns
from tamiz.operators.ordering import top_n_per_group, with_row_numbers
from tamiz.operators.quantiles import summarize
from tamiz.operators.reshape import finite_values, fill_missing_groups, to_long
from tamiz.operators.selection import (
    TYPES_BY_KIND,
    columns_of_kind,
    nan_to_null,
    select_columns,
)
from tamiz.runtime import checkpoint, create_small_df

BY_FREQUENCY = "frequency"
BY_VALUE = "value"

_COUNTS_SCHEMA = "column_name string, value_text string, n_rows bigint"


def table_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, row count and non-null count. NaN is treated as null."""
    struct_exprs = ", ".join(
        f"struct({literal(name)} AS column_name, {ordinal} AS ordinal, {literal(sql_type)} AS data_type,"
        f" count(*) AS n_rows, count({ident(name)}) AS n_filled)"
        for ordinal, (name, sql_type) in enumerate(df.dtypes, 1)
    )
    return (
        nan_to_null(df)
        .selectExpr(f"array({struct_exprs}) AS entries")
        .selectExpr("inline(entries)")
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Count the null and NaN values in each column."""
    return table_profile(df).selectExpr("column_name", "n_rows - n_filled AS n_missing")


def duplicate_count(df: DataFrame) -> DataFrame:
    """Return one row counting all rows, duplicates (excluding first occurrences), missing cells and incomplete rows.

    Columns are packed before the shuffle. Their nulls are counted first to avoid unpacking them afterwards.
    """

    def build_null_count_expr(cols: Sequence[str]) -> str:
        return " + ".join(f"int({ident(name)} IS NULL)" for name in cols)

    packable_cols = packable_columns(df)
    packed_null_counts = (
        {"_joined_gaps": build_null_count_expr(packable_cols)} if packable_cols else {}
    )
    packed_df = pack_columns(
        with_columns(nan_to_null(df), packed_null_counts), keep=list(packed_null_counts)
    )
    counts_df = packed_df.groupBy(*quote_identifiers(packed_df.columns)).agg(
        *aliased_columns(_copies="count(*)")
    )
    null_count_expr = " + ".join(
        [*packed_null_counts, build_null_count_expr(packed_df.columns)]
    )
    metric_exprs = {
        "n_rows": "_copies",
        "n_duplicates": "_copies - 1",
        "n_missing_cells": "_copies * _gaps",
        "n_incomplete_rows": "if(_gaps > 0, _copies, 0)",
    }
    return counts_df.selectExpr("_copies", f"{null_count_expr} AS _gaps").select(
        *aliased_columns(
            {name: f"coalesce(sum({expr}), 0)" for name, expr in metric_exprs.items()}
        )
    )


def describe_numeric(
    df: DataFrame, cols: Sequence[str] | None = None, exact: bool = True
) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and quartiles of each numeric column's finite values."""
    cols = cols or columns_of_kind(df, "number")
    summary_df = summarize(finite_values(df, cols), ["variable"], exact=exact)
    return fill_missing_groups(
        summary_df.withColumnRenamed("variable", "column_name"),
        "column_name",
        cols,
        ["n_values"],
    )


class LevelCounts:
    """Value counts for multiple columns, shared by all categorical reports.

    ``counts`` holds ``n_rows`` per ``column_name`` and ``value_text``. Both null and NaN have a null ``value_text``.
    If ``order_by`` is set, ``first_seen`` holds that column's minimum for each value.
    """

    def __init__(
        self,
        df: DataFrame,
        cols: Sequence[str] | None = None,
        order_by: str | None = None,
    ) -> None:
        self.cols = list(cols or (name for name in df.columns if name != order_by))
        self.kinds = {
            name: kind for kind in TYPES_BY_KIND for name in columns_of_kind(df, kind)
        }
        position_exprs = {"_position": ident(order_by)} if order_by else {}
        first_seen_agg = {"first_seen": "min(_position)"} if order_by else {}
        strings_df = nan_to_null(df).select(
            *aliased_columns(position_exprs),
            *aliased_columns({c: f"string({ident(c)})" for c in self.cols}),
        )
        long_df = to_long(
            strings_df, list(position_exprs), self.cols, "column_name", "value_text"
        )
        self.counts = long_df.groupBy("column_name", "value_text").agg(
            *aliased_columns(first_seen_agg, n_rows="count(*)")
        )
        self._stored = False

    def store(self) -> "LevelCounts":
        """Checkpoint the counts so that subsequent reports share a single table scan."""
        if not self._stored:
            self.counts, self._stored = checkpoint(self.counts), True
        return self

    def summary(self) -> DataFrame:
        """Return each column's non-null, missing and distinct counts and its mode; ties go to the smallest string."""
        placeholders_df = create_small_df(
            self.counts.sparkSession,
            [(name, None, 0) for name in self.cols],
            _COUNTS_SCHEMA,
        )
        non_null_filter = "FILTER (WHERE value_text IS NOT NULL)"
        totals_df = (
            self.counts.unionByName(placeholders_df, allowMissingColumns=True)
            .groupBy("column_name")
            .agg(
                *aliased_columns(
                    n_rows="sum(n_rows)",
                    n_filled=f"coalesce(sum(n_rows) {non_null_filter}, 0)",
                    n_distinct="count(value_text)",
                    top=f"min(struct(-n_rows AS rarity, value_text)) {non_null_filter}",
                )
            )
        )
        return totals_df.select(
            *aliased_columns(
                column_name="column_name",
                ordinal=f"int(array_position({array_literal(self.cols)}, column_name))",
                kind=map_lookup("column_name", self.kinds, "'other'"),
                n_rows="n_rows",
                n_filled="n_filled",
                n_missing="n_rows - n_filled",
                n_distinct="n_distinct",
                top_count="coalesce(-top.rarity, 0)",
                top_value="top.value_text",
            )
        )

    def frequencies(
        self, null_label: str, cols: Sequence[str] | None = None, dropna: bool = False
    ) -> DataFrame:
        """Return each level's count and percentage of all rows.

        ``is_null`` distinguishes nulls from values that equal ``null_label``.
        """
        levels_df = self._with_column_total(cols, "sum(n_rows)")
        return (
            levels_df.filter("value_text IS NOT NULL") if dropna else levels_df
        ).select(
            *aliased_columns(
                column_name="column_name",
                value_text=f"coalesce(value_text, {literal(null_label)})",
                is_null="value_text IS NULL",
                n_rows="n_rows",
                pct=percent("n_rows", "_total"),
            )
        )

    def examples(
        self, threshold: int = 50, sample: int = 5, cols: Sequence[str] | None = None
    ) -> DataFrame:
        """List distinct values by first occurrence, limited to ``sample`` if cardinality exceeds ``threshold``."""
        levels_df = self._with_column_total(cols, "count(value_text)").filter(
            "value_text IS NOT NULL"
        )
        earliest_df = top_n_per_group(
            levels_df,
            max(threshold, sample),
            ["first_seen", "value_text"],
            ["column_name"],
        )
        examples_df = earliest_df.filter(
            f"_total <= {threshold} OR ordinal <= {sample}"
        )
        return examples_df.selectExpr(
            "column_name", "ordinal", "value_text", "first_seen", "_total AS n_distinct"
        )

    def _with_column_total(
        self, cols: Sequence[str] | None, total_expr: str
    ) -> DataFrame:
        levels_df = self.store().counts.filter(is_in("column_name", cols or self.cols))
        totals_df = levels_df.groupBy("column_name").agg(
            *aliased_columns(_total=total_expr)
        )
        return levels_df.join(F.broadcast(totals_df), "column_name")


def describe_categorical(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Return the non-null, missing and distinct counts and the most frequent value of each string column."""
    summary_df = LevelCounts(df, cols or columns_of_kind(df, "text")).summary()
    return summary_df.selectExpr(
        "column_name",
        "n_filled AS n_values",
        "n_missing",
        "n_distinct",
        "top_value",
        "top_count",
    )


def frequency_table(
    df: DataFrame, cols: Sequence[str], null_label: str, dropna: bool = False
) -> DataFrame:
    """Return the count and percentage of all rows for each level of ``cols``."""
    return LevelCounts(df, cols).frequencies(null_label, dropna=dropna)


def distinct_profile(
    df: DataFrame,
    cols: Sequence[str],
    order_by: str,
    threshold: int = 50,
    sample: int = 5,
) -> DataFrame:
    """List each column's distinct values, or only the first ``sample`` if its cardinality exceeds ``threshold``."""
    return LevelCounts(df, cols, order_by).examples(threshold, sample)


def low_information_columns(
    df: DataFrame, dominance_threshold: float = 0.8, max_levels: int = 50
) -> DataFrame:
    """Flag columns that are constant, dominated by one level, or strings with too many levels to encode."""
    min_share = Fraction(dominance_threshold).limit_denominator(10_000)
    return (
        LevelCounts(df)
        .summary()
        .select(
            *aliased_columns(
                column_name="column_name",
                n_levels="n_distinct",
                top_share="coalesce(try_divide(top_count, n_rows), 0D)",
                is_constant="n_distinct <= 1",
                is_dominated=f"top_count > 0 AND top_count * {min_share.denominator} >= n_rows * {min_share.numerator}",
                is_fragmented=f"kind = 'text' AND n_distinct > {max_levels}",
            )
        )
    )


def top_k_values(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """List each column's most frequent non-null values, up to its limit, breaking ties lexicographically."""
    levels_df = LevelCounts(df, list(limits)).counts.filter("value_text IS NOT NULL")
    ranked_df = top_n_per_group(
        levels_df, max(limits.values()), ["n_rows DESC", "value_text"], ["column_name"]
    )
    top_k_df = ranked_df.filter(f"ordinal <= {map_lookup('column_name', limits)}")
    return select_columns(top_k_df, ["column_name", "ordinal", "value_text", "n_rows"])


def ordered_counts(
    df: DataFrame, sort_orders: Mapping[str, str | Sequence[str]]
) -> DataFrame:
    """Return each column's non-null value counts, numbered in display order.

    A sort order is ``BY_FREQUENCY``, ``BY_VALUE`` or an explicit list of levels. Listed levels are included even
    with a zero count, and unlisted levels sort after them.
    """
    numeric_cols = set(columns_of_kind(df, "number"))
    explicit_orders = {
        name: order for name, order in sort_orders.items() if not isinstance(order, str)
    }

    def build_sort_key(name: str) -> str:
        if name in explicit_orders:
            return f"coalesce(nullif(array_position({array_literal(explicit_orders[name])}, value_text), 0), double('inf'))"
        value_expr = "double(value_text)" if name in numeric_cols else "0D"
        return {BY_FREQUENCY: "double(-n_rows)", BY_VALUE: value_expr}[
            sort_orders[name]
        ]

    levels_df = LevelCounts(df, list(sort_orders)).counts.filter(
        "value_text IS NOT NULL"
    )
    if explicit_orders:
        zero_count_rows = [
            (name, level, 0)
            for name, order in explicit_orders.items()
            for level in order
        ]
        levels_df = levels_df.unionByName(
            create_small_df(df.sparkSession, zero_count_rows, _COUNTS_SCHEMA)
        )
        levels_df = levels_df.groupBy("column_name", "value_text").agg(
            *aliased_columns(n_rows="sum(n_rows)")
        )
    keyed_df = with_columns(
        levels_df,
        _key=case_when(
            (f"column_name = {literal(name)}", build_sort_key(name))
            for name in sort_orders
        ),
    )
    numbered_df = with_row_numbers(
        keyed_df, ["_key", "value_text"], "ordinal", ["column_name"]
    )
    return numbered_df.selectExpr(
        "column_name", "value_text", "int(ordinal) AS ordinal", "n_rows"
    )
