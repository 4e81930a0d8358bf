"""DuckDB SQL fragments shared by the ``sql`` modules, whose reference queries the tests use to validate the jobs."""

from collections.abc import Iterable


def quote_literals(values: Iterable[str]) -> str:
    """Format values as comma-separated SQL string literals, without escaping them."""
    return ", ".join(f"'{value}'" for value in values)


def normalize_text(expr: str) -> str:
    """Build an expression that lowercases text and trims Unicode whitespace."""
    return rf"regexp_replace(lower({expr}), '^[\t-\r\x{{85}}\pZ]+|[\t-\r\x{{85}}\pZ]+$', '', 'g')"


def finite_or_null(expr: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite(CAST({expr} AS DOUBLE)) THEN {expr} END"


def null_if_nan(expr: str) -> str:
    """Build an expression that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def all_finite(names: Iterable[str]) -> str:
    """Build a predicate that checks whether all the named columns are non-null and finite."""
    return " AND ".join(f"isfinite({name})" for name in names)


def is_decimal(expr: str) -> str:
    """Build a predicate that checks whether a string is a decimal number."""
    return rf"regexp_full_match({expr}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"


def percent(numerator: str, denominator: str) -> str:
    """Build a percentage expression, rounded half to even to two decimal places using integer arithmetic."""
    quotient = f"(10000 * {numerator} // nullif({denominator}, 0))"
    twice_remainder = f"2 * (10000 * {numerator} % nullif({denominator}, 0))"
    should_round_up = f"{twice_remainder} > {denominator} OR ({twice_remainder} = {denominator} AND {quotient} % 2 = 1)"
    return f"CAST({quotient} + CAST({should_round_up} AS INTEGER) AS DOUBLE) / 100"


def unpivot(
    source: str, names: Iterable[str], value_template: str = "{}", keep: str = ""
) -> str:
    """Build a query that unpivots columns to ``(variable, value, keep...)``, applying ``value_template`` to each."""
    extra_cols = f", {keep}" if keep else ""
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS variable, {value_template.replace('{}', name)} AS value{extra_cols} FROM {source}"
        for name in names
    )


def pearson(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate that is null if either column is constant.

    In each row, ``x`` and ``y`` must be both null or both non-null.
    """
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


NUMERIC_SUMMARY = """avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value"""


def boxplots(group_cols: str) -> str:
    """Build SQL for boxplot statistics of the ``long`` table by ``group_cols``."""
    within_iqr_bounds = (
        "value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9"
    )
    return f"""
SELECT {group_cols}, count(*) AS n_values, q1, median, q3,
       min(value) FILTER ({within_iqr_bounds}) AS whisker_low, max(value) FILTER ({within_iqr_bounds}) AS whisker_high,
       count(*) FILTER (NOT {within_iqr_bounds}) AS n_outliers
FROM long JOIN (SELECT {group_cols}, {NUMERIC_SUMMARY} FROM long GROUP BY ALL) USING ({group_cols})
GROUP BY ALL"""


def density_histograms(group_cols: str, n_bins: int) -> str:
    """Build SQL for density histograms of the ``long`` table by ``group_cols``, sharing bins within each variable."""
    return f""",
spans AS (
    SELECT variable, min(value) AS low, max(value) AS high, count(*) AS n_all FROM long GROUP BY 1 HAVING low < high),
counts AS (
    SELECT {group_cols}, least(floor({n_bins} * (value - low) / (high - low)), {n_bins - 1}) AS bin_no, count(*) AS n
    FROM long JOIN spans USING (variable) GROUP BY ALL),
bins AS (SELECT *, unnest(range({n_bins})) AS bin_no FROM (SELECT DISTINCT {group_cols} FROM counts))
SELECT {group_cols}, CAST(bin_no AS INTEGER) AS bin_no, low + bin_no * ((high - low) / {n_bins}) AS bin_low,
       (high - low) / {n_bins} AS bin_width, coalesce(n, 0) AS n_rows, n_rows / (n_all * bin_width) AS density
FROM bins LEFT JOIN counts USING ({group_cols}, bin_no) JOIN spans USING (variable)"""


SILVERMAN_BANDWIDTH = """0.9 * pow(count(*), -0.2)
    * least(stddev_samp(value), nullif(quantile_cont(value, 0.75) - quantile_cont(value, 0.25), 0) / 1.34)"""


def density_curves(group_cols: str, bandwidth_expr: str, n_points: int) -> str:
    """Build SQL for Gaussian kernel density estimates of the ``long`` table by ``group_cols``.

    The kernel is summed over all values at every grid point.
    """
    return f""",
spans AS (SELECT variable, min(value) AS low, max(value) AS high, count(*) AS n_all FROM long GROUP BY 1),
widths AS (SELECT {group_cols}, {bandwidth_expr} AS bandwidth FROM long GROUP BY ALL HAVING min(value) < max(value)),
grid AS (SELECT *, unnest(range({n_points})) AS point_no FROM widths JOIN spans USING (variable)),
heights AS (
    SELECT {group_cols}, CAST(point_no AS INTEGER) AS point_no, x, bandwidth,
           sum(n * exp(-0.5 * pow((x - value) / bandwidth, 2)) / (n_all * bandwidth * sqrt(2 * pi()))) AS density
    FROM (SELECT *, low + point_no * ((high - low) / {n_points - 1}) AS x FROM grid)
    JOIN (SELECT {group_cols}, value, count(*) AS n FROM long GROUP BY ALL) USING ({group_cols})
    GROUP BY ALL)
SELECT * REPLACE (CASE WHEN density < 1e-12 THEN 0 ELSE density END AS density) FROM heights"""
