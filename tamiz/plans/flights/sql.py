"""DuckDB reference queries for the passenger survey jobs."""

from tamiz.plans.sql_fragments import (
    NUMERIC_SUMMARY,
    boxplots,
    density_curves,
    density_histograms,
    finite_or_null,
    pearson,
    quote_literals,
    unpivot,
)
from tamiz.plans.tables import FLIGHT_SURVEYS, RATINGS

_TEXT_COLUMNS = FLIGHT_SURVEYS.of_type("string")
_MEASUREMENTS = ("age", "flight_distance", "departure_delay", "arrival_delay")
_DELAY_LABELS = (
    "Sin demora",
    "Leve (1–15 min)",
    "Moderada (16–60)",
    "Significativa (61–180)",
    "Severa (>180)",
)
_AS_DOUBLE = "CAST({} AS DOUBLE)"


def _delay_band_expr(delay_col: str) -> str:
    case_prefix = f"CASE WHEN {delay_col} = 0 THEN 1 WHEN {delay_col} <= 15 THEN 2 WHEN {delay_col} <= 60 THEN 3"
    return f"[{quote_literals(_DELAY_LABELS)}][{case_prefix} WHEN {delay_col} <= 180 THEN 4 ELSE 5 END]"


def _rating_band_expr(rating_col: str) -> str:
    return f"CASE WHEN {rating_col} <= 2 THEN 'Bajo' WHEN {rating_col} <= 4 THEN 'Medio' ELSE 'Alto' END"


_WITH_CLEAN = f"""
WITH complete AS (SELECT * FROM flight_surveys WHERE COLUMNS(*) IS NOT NULL AND isfinite(arrival_delay)),
once AS (SELECT min(row_no) AS row_no, * EXCLUDE (row_no) FROM complete GROUP BY ALL),
clean AS MATERIALIZED (
    SELECT * EXCLUDE (passenger_id) REPLACE ({", ".join(f"lower({name}) AS {name}" for name in _TEXT_COLUMNS)}),
           CASE lower(satisfaction) WHEN 'satisfied' THEN 1 WHEN 'neutral or dissatisfied' THEN 0
                END AS satisfaction_bin,
           CASE WHEN age <= 35 THEN 'Jovenes' WHEN age <= 65 THEN 'Adultos' ELSE 'Adultos mayores' END AS age_band,
           CASE WHEN flight_distance <= 1500 THEN 'Corto' WHEN flight_distance <= 3000 THEN 'Medio'
                ELSE 'Largo' END AS distance_band,
           {_delay_band_expr("departure_delay")} AS departure_band, {_delay_band_expr("arrival_delay")} AS arrival_band
    FROM once WHERE age >= 18),
labelled AS (SELECT *, satisfaction_bin AS target FROM clean WHERE satisfaction_bin IS NOT NULL)"""

CLEAN_RESPONSES = f"{_WITH_CLEAN} SELECT * FROM clean"

CLEANING_FUNNEL = f"""{_WITH_CLEAN}
SELECT *, lag(n_rows, 1, n_rows) OVER (ORDER BY step_no) - n_rows AS n_removed
FROM (SELECT 0 AS step_no, 'raw' AS step_name, count(*) AS n_rows FROM flight_surveys
      UNION ALL SELECT 1, 'complete', count(*) FROM complete
      UNION ALL SELECT 2, 'distinct', count(*) FROM once
      UNION ALL SELECT 3, 'adult', count(*) FROM clean)"""

FIRST_ROWS = f"""
SELECT CAST(row_number() OVER (ORDER BY row_no) AS INTEGER) AS ordinal, row_no, {", ".join(_TEXT_COLUMNS)}
FROM flight_surveys QUALIFY ordinal <= 10"""

NUMERIC_SUMMARIES = f"""
SELECT variable AS column_name, count(value) AS n_values, {NUMERIC_SUMMARY}
FROM ({unpivot("flight_surveys", [*_MEASUREMENTS, *RATINGS], finite_or_null(_AS_DOUBLE))}) GROUP BY 1"""

LEVEL_COUNTS = f"""{_WITH_CLEAN},
delays AS (
    {unpivot("clean", ["departure_band", "arrival_band"], keep="row_no")}
    UNION ALL SELECT 'departure_band', unnest([{quote_literals(_DELAY_LABELS)}]), NULL
    UNION ALL SELECT 'arrival_band', unnest([{quote_literals(_DELAY_LABELS)}]), NULL),
levels AS (
    SELECT variable, value AS level_name, count(*) AS n_rows, -count(*) AS place
    FROM ({unpivot("clean", _TEXT_COLUMNS)}) GROUP BY ALL
    UNION ALL SELECT variable, CAST(value AS VARCHAR), count(*), value FROM ({unpivot("clean", RATINGS)}) GROUP BY ALL
    UNION ALL SELECT variable, value, count(row_no), list_position([{quote_literals(_DELAY_LABELS)}], value) FROM delays GROUP BY ALL)
SELECT variable, level_name,
       CAST(row_number() OVER (PARTITION BY variable ORDER BY place, level_name) AS INTEGER) AS ordinal, n_rows
FROM levels"""

BOXPLOTS = f"""{_WITH_CLEAN},
grouped AS (SELECT *, 'all' AS group_name FROM clean UNION ALL SELECT * EXCLUDE (target), satisfaction FROM labelled),
long AS ({unpivot("grouped", [*_MEASUREMENTS, *RATINGS], _AS_DOUBLE, "group_name")})
{boxplots("variable, group_name")}"""

_WITH_MEASUREMENTS = f"{_WITH_CLEAN}, long AS ({unpivot('labelled', _MEASUREMENTS, _AS_DOUBLE, 'target')})"

DENSITY_HISTOGRAMS = _WITH_MEASUREMENTS + density_histograms("variable, target", 30)

_SCOTT_BANDWIDTH = "stddev_samp(value) * pow(count(*), -0.2)"

DENSITY_CURVES = _WITH_MEASUREMENTS + density_curves(
    "variable, target", _SCOTT_BANDWIDTH, 200
)

_SEGMENTS = (
    "customer_type",
    "type_of_travel",
    "travel_class",
    "distance_band",
    "age_band",
)

RATES_BY_SEGMENT = f"""{_WITH_CLEAN},
rated AS (
    SELECT variable AS service, value AS rating, * EXCLUDE (variable, value)
    FROM ({unpivot("labelled", ["online_boarding", "inflight_entertainment"], keep="*")}))
SELECT service, variable AS segment, value AS level_name, {_rating_band_expr("rating")} AS rating_band,
       count(*) AS n_rows, avg(target) AS satisfied_rate, service_r
FROM ({unpivot("rated", _SEGMENTS, keep="service, rating, target")})
JOIN (SELECT service, {pearson("rating", "target")} AS service_r FROM rated GROUP BY 1) USING (service)
GROUP BY ALL"""

CROSSTABS = f"""{_WITH_CLEAN},
levels AS (
    SELECT variable, value AS level_name, list(satisfaction) AS answers
    FROM ({unpivot("clean", ["gender", *_SEGMENTS, "departure_band", "arrival_band"], keep="satisfaction")})
    GROUP BY ALL),
cells AS (SELECT *, unnest((SELECT list(DISTINCT satisfaction) FROM clean)) AS satisfaction FROM levels)
SELECT variable, level_name, satisfaction, len(list_filter(answers, lambda answer: answer = satisfaction)) AS n_rows,
       100 * n_rows / len(answers) AS pct
FROM cells"""

MEAN_SATISFACTION_PIVOT = f"""{_WITH_CLEAN}
SELECT variable AS row_variable, value AS row_level,
       avg(target) FILTER (travel_class = 'business') AS business,
       avg(target) FILTER (travel_class = 'eco') AS eco,
       avg(target) FILTER (travel_class = 'eco plus') AS eco_plus,
       avg(target) FILTER (variable = 'age_band' AND type_of_travel = 'business travel') AS business_travel,
       avg(target) FILTER (variable = 'age_band' AND type_of_travel = 'personal travel') AS personal_travel
FROM ({unpivot("labelled", ["age_band", "type_of_travel"], keep="*")}) GROUP BY ALL"""

SERVICE_CORRELATIONS = f"""{_WITH_CLEAN},
long AS ({unpivot("clean", [*RATINGS, "satisfaction_bin"], keep="row_no")})
SELECT a.variable AS variable_a, b.variable AS variable_b, count(*) AS n_pairs, {pearson("a.value", "b.value")} AS r
FROM long a JOIN long b USING (row_no) WHERE a.value IS NOT NULL AND b.value IS NOT NULL GROUP BY ALL"""

RATING_AUC = f"""{_WITH_CLEAN},
counts AS (
    SELECT variable AS service, value, target, count(*) AS n,
           CAST(sum(count(*)) OVER (PARTITION BY variable, target) AS BIGINT) AS n_class
    FROM ({unpivot("labelled", RATINGS, keep="target")}) GROUP BY 1, 2, 3),
areas AS (
    SELECT service, p.n_class AS n_positive, q.n_class AS n_negative,
           sum(p.n * q.n * (1 + sign(p.value - q.value))) / (2 * sum(p.n * q.n)) AS auc
    FROM counts p JOIN counts q USING (service) WHERE p.target = 1 AND q.target = 0 GROUP BY ALL)
SELECT *, CAST(row_number() OVER (ORDER BY auc DESC, service) AS INTEGER) AS ordinal FROM areas"""

RATES_BY_BOARDING_BAND = f"""{_WITH_CLEAN}
SELECT type_of_travel, travel_class, {_rating_band_expr("online_boarding")} AS boarding_band, count(*) AS n_rows,
       count(*) FILTER (target = 1) AS n_satisfied, avg(target) AS satisfied_rate
FROM labelled GROUP BY ALL"""
