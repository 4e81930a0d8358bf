"""Exact and approximate quantiles per group.

Spark's exact ``percentile`` collects all distinct values of a group in one buffer. The exact implementation here
counts distinct values and ranks them using ``with_running_totals``, distributing large groups across the cluster.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tamiz.functions.numbers import is_finite
from tamiz.functions.sql import (
    array_literal,
    with_columns,
    ident,
    quote_identifiers,
    literal,
    aliased_columns,
)
from tamiz.operators.ordering import with_running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4000


def rank_distinct_values(
    values_df: DataFrame, by: Sequence[str], weight: str = "1L"
) -> DataFrame:
    """Count each distinct ``value`` per group as ``n``, adding ``n_before``, ``n_total`` and the group's ``mean``."""
    counts_df = values_df.groupBy(*quote_identifiers(by), "value").agg(
        *aliased_columns(n=f"sum({weight})", mass=f"sum({weight}) * value")
    )
    ranked_df = with_running_totals(counts_df, ["n", "mass"], ["value"], by)
    return with_columns(ranked_df, mean="mass_total / n_total").drop(
        "mass", "mass_before", "mass_total"
    )


def summarize_ranked_values(
    ranked_df: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Aggregate ``rank_distinct_values`` output to count, mean, sample stddev, min, max and quantiles per group."""
    sum_of_squares_expr = (
        "if(count(*) = 1, 0D, sum(n * (value - mean) * (value - mean)))"
    )
    return ranked_df.groupBy(*quote_identifiers(by)).agg(
        *aliased_columns(
            n_values="sum(n)",
            mean="max(mean)",
            sd=f"sqrt(try_divide({sum_of_squares_expr}, sum(n) - 1))",
        ),
        *aliased_columns(min_value="min(value)"),
        *aliased_columns(
            {name: _interpolated_quantile_expr(p) for name, p in probabilities.items()}
        ),
        *aliased_columns(max_value="max(value)"),
    )


def summarize(
    values_df: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
    exact: bool = True,
) -> DataFrame:
    """Summarise ``value``, which must be finite, per group. ``exact=False`` uses a single-pass, fixed-size sketch."""
    if exact:
        return summarize_ranked_values(
            rank_distinct_values(values_df, by), by, probabilities
        )
    percentiles_expr = f"percentile_approx(value, {array_literal(probabilities.values())}, {SKETCH_ACCURACY})"
    return values_df.groupBy(*quote_identifiers(by)).agg(
        *aliased_columns(
            n_values="count(*)",
            mean="avg(value)",
            sd="stddev_samp(value)",
            min_value="min(value)",
        ),
        *aliased_columns(
            {
                name: f"{percentiles_expr}[{index}]"
                for index, name in enumerate(probabilities)
            }
        ),
        *aliased_columns(max_value="max(value)"),
    )


def quantiles(
    df: DataFrame,
    col: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    exact: bool = True,
) -> DataFrame:
    """Return the named quantiles of a column's finite values per group, omitting groups with no finite values."""
    group_aliases = [f"_group_{index}" for index in range(len(by))]
    values_df = (
        df.selectExpr(*quote_identifiers(by), f"double({ident(col)})")
        .toDF(*group_aliases, "value")
        .filter(is_finite("value"))
    )
    probabilities_by_alias = {
        f"_cut_{index}": p for index, p in enumerate(probabilities.values())
    }
    return (
        summarize(values_df, group_aliases, probabilities_by_alias, exact)
        .select(*group_aliases, *probabilities_by_alias)
        .toDF(*by, *probabilities)
    )


def column_quantiles(
    df: DataFrame, col: str, probabilities: Sequence[float], exact: bool = True
) -> list[float]:
    """Return a column's quantiles as Python floats, or an empty list if it has no finite values."""
    row = quantiles(
        df, col, {f"p{index}": p for index, p in enumerate(probabilities)}, exact=exact
    ).first()
    return [value for value in row if value is not None]


def _interpolated_quantile_expr(p: float) -> str:
    """Build an aggregate expression that linearly interpolates ranked values at position ``(n - 1) * p``."""
    position = f"(n_total - 1) * {literal(float(p))}"
    lower = f"max(value) FILTER (WHERE n_before <= floor({position}))"
    upper = f"max(value) FILTER (WHERE n_before <= ceil({position}))"
    fraction = f"max({position} - floor({position}))"
    return f"least(greatest({lower} * (1 - {fraction}) + {upper} * {fraction}, {lower}), {upper})"
