"""Running totals and row numbers that scale to large or skewed groups.

An ordered window sorts each group in a single task. To avoid that, rows are range-partitioned by the sort key and
the window is evaluated per partition. Contributions from a group's other partitions are then merged in from a
broadcast table with at most two rows per partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions.sql import (
    with_columns,
    ident,
    quote_identifiers,
    column_list_sql,
    aliased_columns,
)
from tamiz.operators.joins import skew_aware_join
from tamiz.runtime import checkpoint, partition_count

# SQL templates for merging two partial aggregates, either of which may be null.
_MERGE_EXPRS = {"sum": "coalesce({}, 0) + coalesce({}, 0)", "max": "greatest({}, {})"}


def with_running_totals(
    df: DataFrame,
    cols: Sequence[str],
    order_by: Sequence[str],
    by: Sequence[str] = (),
    aggregate: str = "sum",
    many_groups: bool = False,
) -> DataFrame:
    """Add the sum or max over each group's preceding rows (``<col>_before``) and all its rows (``<col>_total``).

    ``order_by`` sorts ascending with nulls first and must be unique within a group. Set ``many_groups`` when the group
    count grows with the table: an extra pass then limits the second shuffle to two groups per partition.
    """
    merge_template = _MERGE_EXPRS[aggregate]
    group_cols = list(by) or ["_whole"]
    partitioned_df = df.repartitionByRange(*quote_identifiers([*by, *order_by]))
    # Range boundaries are sampled, so checkpoint to ensure both branches below see the same partitioning.
    partitioned_df = checkpoint(
        with_columns(partitioned_df, _range="spark_partition_id()", _whole="0")
    )

    def build_window_expr(
        column: str, partition_cols: Sequence[str], order_cols: Sequence[str] = ()
    ) -> str:
        frame = (
            f"ORDER BY {column_list_sql(order_cols)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
            if order_cols
            else ""
        )
        return f"{aggregate}({ident(column)}) OVER (PARTITION BY {column_list_sql(partition_cols)} {frame})"

    partial_keys = ["_range", *group_cols]
    local_exprs = {}
    global_exprs = {}
    merged_exprs = {}
    for index, column in enumerate(cols):
        before_col = f"{column}_before"
        total_col = f"{column}_total"
        local_exprs[before_col] = merge_template.format(
            build_window_expr(column, partial_keys, order_by), "NULL"
        )
        local_exprs[total_col] = merge_template.format(
            build_window_expr(column, partial_keys), "NULL"
        )
        global_exprs[f"_before_{index}"] = build_window_expr(
            column, group_cols, ["_range"]
        )
        global_exprs[f"_total_{index}"] = build_window_expr(column, group_cols)
        merged_exprs[before_col] = merge_template.format(
            ident(before_col), f"_before_{index}"
        )
        merged_exprs[total_col] = f"coalesce(_total_{index}, {ident(total_col)})"

    result_df = with_columns(partitioned_df, local_exprs)
    if partition_count(partitioned_df) > 1:
        # Only a partition's first and last groups can span partitions, which bounds the broadcast size.
        candidates_df = (
            _filter_boundary_groups(partitioned_df, group_cols)
            if many_groups
            else partitioned_df
        )
        partials_df = candidates_df.groupBy(*quote_identifiers(partial_keys)).agg(
            *aliased_columns({c: f"{aggregate}({ident(c)})" for c in cols})
        )
        partials_df = with_columns(
            partials_df,
            global_exprs,
            _pieces=f"count(*) OVER (PARTITION BY {column_list_sql(group_cols)})",
        )
        offsets_df = F.broadcast(
            partials_df.filter("_pieces > 1").select(
                *quote_identifiers([*partial_keys, *global_exprs])
            )
        )
        result_df = with_columns(
            skew_aware_join(result_df, offsets_df, partial_keys, nulls_match=True),
            merged_exprs,
        ).drop(*global_exprs)
    return result_df.drop("_range", "_whole")


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], out: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group, sorted ascending by ``order_by``."""
    counted_df = with_running_totals(with_columns(df, _row="1"), ["_row"], order_by, by)
    return with_columns(counted_df, {out: "_row_before + 1"}).drop(
        "_row", "_row_before", "_row_total"
    )


def top_n_per_group(
    df: DataFrame,
    n: int,
    order_by: Sequence[str],
    by: Sequence[str],
    out: str = "ordinal",
) -> DataFrame:
    """Return the top ``n`` rows per group with row numbers; ``order_by`` takes SQL sort expressions like ``n DESC``.

    For ``n`` up to 1,000, Spark limits each group to ``n`` rows per task before the shuffle.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {column_list_sql(by)} ORDER BY {', '.join(order_by)})"
    return with_columns(df, {out: row_number_expr}).filter(f"{ident(out)} <= {n}")


def _filter_boundary_groups(
    partitioned_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    group_key = f"struct({column_list_sql(group_cols)})"
    bounds_df = partitioned_df.groupBy("_range").agg(
        *aliased_columns(_first=f"min({group_key})", _last=f"max({group_key})")
    )
    return partitioned_df.join(F.broadcast(bounds_df), "_range").filter(
        f"{group_key} <=> _first OR {group_key} <=> _last"
    )
