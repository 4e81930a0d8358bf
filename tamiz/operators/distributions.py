"""Summary tables for histograms, density curves and boxplots. Null and non-finite values are skipped."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions.sql import (
    with_columns,
    quote_identifiers,
    literal,
    aliased_columns,
)
from tamiz.operators.joins import lookup
from tamiz.operators.quantiles import (
    rank_distinct_values,
    summarize,
    summarize_ranked_values,
)
from tamiz.operators.reshape import finite_values

# Silverman's rule uses the interquartile range for robustness to outliers; Scott's uses only the standard deviation.
BANDWIDTH_RULES = {
    "silverman": "0.9D * if(q3 > q1, least(sd, (q3 - q1) / 1.34D), sd) * pow(n_values, -0.2D)",
    "scott": "sd * pow(n_values, -0.2D)",
}

# Densities below this are reported as 0.
MIN_DENSITY = 1e-12

# At this many bandwidths a kernel decays to 1e-42 of its peak, far below the precision of any reported density.
_KERNEL_CUTOFF = 14

# Values within this distance of a boxplot fence are not outliers, to allow for rounding error in the fence.
FENCE_TOLERANCE = 1e-9

_IS_LOW_OUTLIER = f"value < fence_low - {literal(FENCE_TOLERANCE)}"
_IS_OUTLIER = f"({_IS_LOW_OUTLIER} OR value > fence_high + {literal(FENCE_TOLERANCE)})"


def histogram_width(df: DataFrame, cols: Sequence[str], width: float) -> DataFrame:
    """Count values in right-closed bins centred on the multiples of ``width``. Empty bins are omitted."""
    width_expr = literal(float(width))
    binned = with_columns(finite_values(df, cols), _bin=f"rint(value / {width_expr})")
    # Rounding in the division can put a value in the wrong bin; correct it by comparing against the bin edges.
    bin_no = f"floor(_bin + int(value > (_bin + 0.5D) * {width_expr}) - int(value <= (_bin - 0.5D) * {width_expr}))"
    counts = (
        with_columns(binned, bin_no=bin_no)
        .groupBy("variable", "bin_no")
        .agg(*aliased_columns(n_rows="count(*)"))
    )
    return counts.selectExpr(
        "variable", "bin_no", f"bin_no * {width_expr} AS bin_centre", "n_rows"
    )


def histogram_density(
    df: DataFrame,
    cols: Sequence[str],
    bins: int,
    by: Sequence[str] = (),
    common_norm: bool = True,
) -> DataFrame:
    """Count values in ``bins`` equal-width bins spanning each variable's range, shared by all groups.

    With ``common_norm`` the total area across groups is 1; otherwise each group's area is 1. Empty bins are included;
    a constant variable produces no rows. The input is scanned twice.
    """
    values = finite_values(df, cols, by)
    ranges = _variable_ranges(with_columns(values, n="1L"))
    keys = quote_identifiers(["variable", *by, "low", "high", "n_all"])
    bin_no = f"int(least(floor({bins} * (value - low) / (high - low)), {bins - 1}))"
    counts = (
        with_columns(values.join(ranges, "variable"), bin_no=bin_no)
        .groupBy(*keys, "bin_no")
        .agg(*aliased_columns(n="count(*)"))
    )
    dense_counts = _fill_missing_bins(
        counts, keys, "bin_no", "n", bins, n_group="sum(n)"
    )
    width_expr = f"((high - low) / {bins})"
    return dense_counts.select(
        *quote_identifiers(["variable", *by, "bin_no"]),
        *aliased_columns(
            bin_low=f"low + bin_no * {width_expr}",
            bin_width=width_expr,
            n_rows="n",
            density=f"try_divide(n, {'n_all' if common_norm else 'n_group'} * {width_expr})",
        ),
    )


def kernel_density(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    rule: str = "silverman",
    points: int = 512,
    each_alone: bool = False,
) -> DataFrame:
    """Evaluate a Gaussian kernel density estimate at ``points`` evenly spaced points over each variable's range.

    Groups share the grid but have their own bandwidth. Their curves sum to one density; with ``each_alone``, each
    curve is normalized independently and includes its ``n_values``. Equal values are pre-aggregated, and each one
    contributes only to grid points within the kernel cutoff. Groups with fewer than two distinct values are omitted.
    """
    group_cols = ["variable", *by]
    ranked = rank_distinct_values(finite_values(df, cols, by), group_cols)
    bandwidths = with_columns(
        summarize_ranked_values(ranked, group_cols), bandwidth=BANDWIDTH_RULES[rule]
    ).filter("bandwidth > 0")
    kde_params = bandwidths.select(
        *quote_identifiers(group_cols), "n_values", "bandwidth"
    ).join(_variable_ranges(ranked), "variable")
    kde_params = with_columns(kde_params, step=f"(high - low) / {points - 1}")
    kernels = lookup(
        ranked.select(*quote_identifiers(group_cols), "value", "n"),
        kde_params,
        group_cols,
        "inner",
        nulls_match=True,
    )

    first_point = (
        f"int(greatest(floor((value - low - {_KERNEL_CUTOFF} * bandwidth) / step), 0))"
    )
    last_point = f"int(least(ceil((value - low + {_KERNEL_CUTOFF} * bandwidth) / step), {points - 1}))"
    kernel_points = kernels.selectExpr(
        "*", f"explode(sequence({first_point}, {last_point})) AS point_no"
    )
    kernel_points = with_columns(
        kernel_points, z="(low + point_no * step - value) / bandwidth"
    )
    keys = quote_identifiers(
        [*group_cols, "low", "high", "step", "bandwidth", "n_values", "n_all"]
    )
    kernel_sums = kernel_points.groupBy(*keys, "point_no").agg(
        *aliased_columns(height="sum(n * exp(-0.5D * z * z))")
    )

    density = f"height / ({'n_values' if each_alone else 'n_all'} * bandwidth * {literal(math.sqrt(2 * math.pi))})"
    return _fill_missing_bins(kernel_sums, keys, "point_no", "height", points).select(
        *quote_identifiers([*group_cols, "point_no"]),
        *aliased_columns(x=f"if(point_no = {points - 1}, high, low + point_no * step)"),
        *(["n_values"] if each_alone else []),
        *aliased_columns(
            bandwidth="bandwidth",
            density=f"if({density} < {literal(MIN_DENSITY)}, 0D, {density})",
        ),
    )


def boxplot_stats(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), k: float = 1.5
) -> DataFrame:
    """Return exact quartiles, whiskers (the most extreme values within ``k`` IQRs of the box) and outlier counts."""
    return boxplot_stats_from_long(finite_values(df, cols, by), by, k)


def boxplot_stats_from_long(
    long_df: DataFrame, by: Sequence[str] = (), k: float = 1.5, weight: str = "1L"
) -> DataFrame:
    """Compute ``boxplot_stats`` from long-format ``variable`` and ``value`` rows, with ``weight`` as the frequency."""
    group_cols = ["variable", *by]
    summary_cols = quote_identifiers([*group_cols, "n_values", "q1", "median", "q3"])
    ranked = rank_distinct_values(long_df, group_cols, weight)
    box_stats = _with_fences(
        summarize_ranked_values(ranked, group_cols).select(*summary_cols), k
    )
    values_with_stats = lookup(
        ranked.select(*quote_identifiers(group_cols), "value", "n"),
        box_stats,
        group_cols,
        "inner",
        nulls_match=True,
    )
    return values_with_stats.groupBy(*summary_cols).agg(
        *aliased_columns(
            whisker_low=f"min(value) FILTER (WHERE NOT {_IS_OUTLIER})",
            whisker_high=f"max(value) FILTER (WHERE NOT {_IS_OUTLIER})",
            n_outliers=f"sum(if({_IS_OUTLIER}, n, 0))",
        )
    )


def find_outliers(
    df: DataFrame, cols: Sequence[str], key: str, k: float = 1.5, exact: bool = True
) -> DataFrame:
    """Return the values outside their variable's boxplot fences, with their row key and ``side``."""
    summary = summarize(finite_values(df, cols), ["variable"], exact=exact)
    fences = _with_fences(summary, k).select("variable", "fence_low", "fence_high")
    outliers = (
        finite_values(df, cols, [key])
        .join(F.broadcast(fences), "variable")
        .filter(_IS_OUTLIER)
    )
    return outliers.select(
        *quote_identifiers([key, "variable", "value", "fence_low", "fence_high"]),
        *aliased_columns(side=f"if({_IS_LOW_OUTLIER}, 'low', 'high')"),
    )


def _with_fences(quartiles: DataFrame, k: float) -> DataFrame:
    scaled_iqr = f"{literal(float(k))} * (q3 - q1)"
    return with_columns(
        quartiles, fence_low=f"q1 - {scaled_iqr}", fence_high=f"q3 + {scaled_iqr}"
    )


def _variable_ranges(value_counts: DataFrame) -> DataFrame:
    """Return each non-constant variable's range and count, with a broadcast hint (at most one row per variable)."""
    ranges = value_counts.groupBy("variable").agg(
        *aliased_columns(low="min(value)", high="max(value)", n_all="sum(n)")
    )
    return F.broadcast(ranges.filter("low < high"))


def _fill_missing_bins(
    sparse_df: DataFrame,
    keys: Sequence[str],
    bin_col: str,
    value_col: str,
    n_bins: int,
    **agg_exprs: str,
) -> DataFrame:
    """Expand each group to bins 0 through ``n_bins - 1``, setting ``value_col`` to 0 for missing bins."""
    bin_map_expr = f"map_from_entries(collect_list(struct({bin_col}, {value_col})))"
    grouped = sparse_df.groupBy(*keys).agg(
        *aliased_columns(agg_exprs, _filled=bin_map_expr)
    )
    all_bins = grouped.selectExpr(
        "*", f"explode(sequence(0, {n_bins - 1})) AS {bin_col}"
    )
    return with_columns(
        all_bins, {value_col: f"coalesce(try_element_at(_filled, {bin_col}), 0)"}
    )
