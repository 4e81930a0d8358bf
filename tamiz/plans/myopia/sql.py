"""DuckDB reference queries for the myopia study's descriptive statistics and naive Bayes scores."""

from itertools import combinations

from tamiz.plans.sql_fragments import (
    SILVERMAN_BANDWIDTH,
    all_finite,
    boxplots,
    density_curves,
    density_histograms,
    pearson,
    unpivot,
)
from tamiz.plans.tables import EYE_EXAMS

_MEASURES = EYE_EXAMS.of_type("double")
_ANSWERED = "mio IN ('Si', 'No') AND ma IN ('Si', 'No')"

_WITH_LONG = f"""
WITH usable AS (SELECT * FROM eye_exams WHERE {_ANSWERED} AND {all_finite(_MEASURES)}),
long AS ({unpivot("usable", _MEASURES, keep="mio")})"""

PAIR_CORRELATIONS = "\nUNION ALL ".join(
    f"""SELECT '{group}' AS group_name, '{a}' AS variable_a, '{b}' AS variable_b,
           count(*) AS n_pairs, {pearson(a, b)} AS r
    FROM eye_exams WHERE '{group}' IN ('all', mio) AND {all_finite([a, b])}"""
    for group in ("all", "Si", "No")
    for a, b in combinations(_MEASURES, 2)
)

SHARES_BY_MOTHER = f"""
SELECT ma, unnest(['Si', 'No']) AS mio, unnest([myopic, total - myopic]) AS n_rows, 100 * n_rows / total AS pct
FROM (SELECT ma, count(*) AS total, count(*) FILTER (mio = 'Si') AS myopic
      FROM eye_exams WHERE {_ANSWERED} GROUP BY 1)"""

BOXPLOTS = _WITH_LONG + boxplots("variable, mio")

DENSITY_HISTOGRAMS = _WITH_LONG + density_histograms("variable", 30)

DENSITY_CURVES = _WITH_LONG + density_curves("variable", SILVERMAN_BANDWIDTH, 512)

CLASS_DENSITY_CURVES = f"""
WITH long AS (FROM ({unpivot("eye_exams", _MEASURES, keep="mio")}) WHERE mio IN ('Si', 'No') AND isfinite(value)),
spans AS (SELECT variable, min(value) AS low, max(value) AS high FROM long GROUP BY 1),
classes AS (
    SELECT variable, mio, count(*) AS n_values, {SILVERMAN_BANDWIDTH} AS bandwidth
    FROM long GROUP BY ALL HAVING min(value) < max(value)),
grid AS (SELECT *, CAST(unnest(range(512)) AS INTEGER) AS point_no FROM classes JOIN spans USING (variable)),
heights AS (
    SELECT variable, mio, point_no, x, n_values, bandwidth,
           avg(exp(-0.5 * pow((x - value) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))) AS density
    FROM (SELECT *, low + point_no * ((high - low) / 511) AS x FROM grid) JOIN long USING (variable, mio) GROUP BY ALL)
SELECT * REPLACE (CASE WHEN density < 1e-12 THEN 0 ELSE density END AS density) FROM heights"""

NAIVE_BAYES_SCORES = f"""{_WITH_LONG},
classes AS (
    SELECT mio AS class, count(*) / (SELECT count(*) FROM usable) AS prior, avg(CAST(ma = 'Si' AS INTEGER)) AS share
    FROM usable GROUP BY 1),
normals AS (
    SELECT variable, mio AS class, avg(value) AS mean, stddev_samp(value) AS sd FROM long GROUP BY 1, 2
    QUALIFY count(*) FILTER (sd > 0) OVER (PARTITION BY variable) = 2),
log_terms AS (
    SELECT row_no, class, -ln(sd) - pow((value - mean) / sd, 2) / 2 AS term
    FROM ({unpivot("eye_exams", _MEASURES, keep="row_no")}) JOIN normals USING (variable) WHERE isfinite(value)
    UNION ALL
    SELECT row_no, class,
           ln(prior * coalesce(nullif(CASE ma WHEN 'Si' THEN share WHEN 'No' THEN 1 - share ELSE 1 END, 0), 0.001))
    FROM (SELECT row_no, ma, unnest(['Si', 'No']) AS class FROM eye_exams) JOIN classes USING (class))
SELECT row_no, mio, 1 / (1 + exp(least(against, 700))) AS probability,
       CASE WHEN probability > 0.5 THEN 'Si' ELSE 'No' END AS predicted
FROM eye_exams
JOIN (SELECT row_no, sum(CASE class WHEN 'No' THEN term ELSE -term END) AS against FROM log_terms GROUP BY 1)
USING (row_no)"""
