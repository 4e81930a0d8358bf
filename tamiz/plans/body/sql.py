"""DuckDB SQL equivalents of the body measurement jobs."""

from tamiz.plans.sql_fragments import (
    NUMERIC_SUMMARY,
    SILVERMAN_BANDWIDTH,
    all_finite,
    boxplots,
    density_curves,
    density_histograms,
    pearson,
    quote_literals,
    unpivot,
)
from tamiz.plans.tables import BODY_MEASURES

_MEASURES = BODY_MEASURES.of_type("double")

_WITH_LONG = f"""
WITH complete AS (SELECT * FROM body_measures WHERE {all_finite(_MEASURES)}),
long AS ({unpivot("complete", _MEASURES, keep="row_no, grc")})"""

INCOMPLETE_ROWS = f"""
SELECT row_no, string_agg(variable, ',' ORDER BY list_position([{quote_literals(_MEASURES)}], variable)) AS missing_columns,
       CAST(count(*) AS INTEGER) AS n_missing
FROM ({unpivot("body_measures", _MEASURES, keep="row_no")}) WHERE isfinite(value) IS NOT TRUE GROUP BY 1"""

LONG_TABLE = f"{_WITH_LONG} SELECT row_no, variable, value AS valor, grc FROM long WHERE variable != 'grc'"

HISTOGRAMS = f"""{_WITH_LONG}
SELECT variable, bin_no, CAST(5 * bin_no AS DOUBLE) AS bin_centre, count(*) AS n_rows
FROM (SELECT variable, CAST(ceil((value - 2.5) / 5) AS BIGINT) AS bin_no FROM long) GROUP BY ALL"""

DENSITY_CURVES = _WITH_LONG + density_curves("variable", SILVERMAN_BANDWIDTH, 512)

DENSITY_HISTOGRAMS = _WITH_LONG + density_histograms("variable", 20)

BOXPLOTS = _WITH_LONG + boxplots("variable")

CORRELATIONS = f"""{_WITH_LONG}
SELECT a.variable AS variable_a, b.variable AS variable_b, count(*) AS n_pairs, {pearson("a.value", "b.value")} AS r
FROM long a JOIN long b USING (row_no) GROUP BY ALL"""

OUTLIER_ROWS = f"""{_WITH_LONG}
SELECT row_no, variable, value AS valor, q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high,
       CASE WHEN value < q1 THEN 'low' ELSE 'high' END AS side
FROM long JOIN (SELECT variable, {NUMERIC_SUMMARY} FROM long GROUP BY 1) USING (variable)
WHERE value < fence_low - 1e-9 OR value > fence_high + 1e-9"""

TREND_LINES = f"""{_WITH_LONG}
SELECT variable, count(*) AS n_rows, CASE WHEN min(value) < max(value) THEN regr_slope(grc, value) END AS slope,
       avg(grc) - slope * avg(value) AS intercept, {pearson("value", "grc")} AS r
FROM long WHERE variable != 'grc' GROUP BY 1"""
