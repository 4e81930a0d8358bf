"""DuckDB SQL reference queries for the case jobs."""

from tamiz.plans.sql_fragments import (
    finite_or_null,
    is_decimal,
    normalize_text,
    null_if_nan,
    percent,
    quote_literals,
    unpivot,
)
from tamiz.plans.tables import CASE_REGISTER, VIOLENCE_FLAGS

_TEXT_COLUMNS = CASE_REGISTER.of_type("string")
_NUMERIC_COLUMNS = CASE_REGISTER.of_type("double")


def _normalized_text_expr(name: str) -> str:
    expr = f"coalesce({normalize_text(name)}, 'nan')"
    if name in (
        "diagnostico",
        "tratamiento",
        "posee_cud",
        "hijos_pea",
        "convivencia_pea",
    ):
        expr = rf"regexp_replace({expr}, '[\t\v\f\x{{85}}\pZ]', ' ', 'g')"
    return f"{expr} AS {name}"


def _corrected_text_expr(name: str) -> str:
    expr = f"coalesce((SELECT outcome FROM fixes WHERE source_column = '{name}' AND match_text = {name}), {name})"
    if name in (
        *_TEXT_COLUMNS[:7],
        "medidas_de_proteccion",
        "personas_a_cargo",
        "red_vincular",
    ):
        expr = f"translate({expr}, ' /', '__')"
    return f"{expr} AS {name}"


def _parse_number_expr(expr: str) -> str:
    return f"CASE WHEN {is_decimal(expr)} THEN {finite_or_null(f'TRY_CAST({expr} AS DOUBLE)')} END"


def _encode_yes_no_expr(name: str, *also_yes: str) -> str:
    yes_literals = quote_literals(["si", *also_yes])
    return f"CASE WHEN {name} IN ({yes_literals}) THEN 1 WHEN {name} IN ('no', 'desconocido') THEN 0 END AS {name}_bin"


_WITH_CLEAN = f"""
WITH fixes AS (
    SELECT source_column, match_text, arg_min(outcome, rule_id) AS outcome
    FROM case_rules WHERE stage = 'clean' GROUP BY ALL),
plain AS (
    SELECT * REPLACE ({", ".join(_normalized_text_expr(name) for name in _TEXT_COLUMNS if name != "denuncio")},
                      CASE WHEN abs(edad) < 9.223372036854775e18 THEN edad END AS edad)
    FROM case_register),
fixed AS (SELECT * REPLACE ({", ".join(_corrected_text_expr(name) for name in _TEXT_COLUMNS if name != "denuncio")}) FROM plain),
typed AS (
    SELECT * REPLACE (
        CAST(trunc(coalesce(edad, (SELECT quantile_cont(edad, 0.5) FROM plain))) AS BIGINT) AS edad,
        coalesce(TRY_CAST(trunc({_parse_number_expr("cant_personas_a_cargo")}) AS BIGINT), 0) AS cant_personas_a_cargo,
        {", ".join(f"CASE WHEN {flag} THEN 1 ELSE 0 END AS {flag}" for flag in VIOLENCE_FLAGS)},
        {finite_or_null("cant_tipos_violencias_por_persona")} AS cant_tipos_violencias_por_persona,
        CASE WHEN fecha_fin_de_vigencia LIKE '%hasta%' AND fecha_fin_de_vigencia LIKE '%junio%' THEN 45809
             WHEN {_parse_number_expr("fecha_fin_de_vigencia")} >= 45474 THEN {_parse_number_expr("fecha_fin_de_vigencia")}
        END AS fecha_fin_de_vigencia)
    FROM fixed),
clean AS MATERIALIZED (
    SELECT * REPLACE (
        CASE WHEN lower(denuncio) NOT IN ('', ' ', 'nan', 'sin dato', 'sin datos') THEN lower(denuncio)
             WHEN fecha_fin_de_vigencia IS NOT NULL AND medidas_de_proteccion NOT IN ('no', 'desconocida') THEN 'si'
             ELSE 'no' END AS denuncio)
    FROM typed)"""

_RULE_MATCHES = """stage = 'feature' AND source_column = variable AND (test IN ('any', 'keep')
    OR (test = 'equals' AND value = match_text) OR (test = 'contains' AND contains(value, match_text)))"""
_WINNING_OUTCOME = (
    "arg_min(CASE WHEN test = 'keep' THEN outcome || value ELSE outcome END, rule_id)"
)
_ENCODED_COLUMNS = [
    name
    for name in _TEXT_COLUMNS
    if name not in ("cant_personas_a_cargo", "fecha_fin_de_vigencia")
]

WITH_FEATURES = f"""{_WITH_CLEAN},
cells AS ({unpivot("clean", _ENCODED_COLUMNS, keep="case_id")}),
level_names AS (
    SELECT variable, value, {_WINNING_OUTCOME} AS name
    FROM (SELECT DISTINCT variable, value FROM cells) JOIN case_rules ON {_RULE_MATCHES} GROUP BY ALL),
held AS (
    SELECT case_id, name FROM cells JOIN level_names USING (variable, value)
    UNION
    SELECT case_id, CASE WHEN edad <= 29 THEN 'EDAD_17_a_29' WHEN edad <= 36 THEN 'EDAD_30_a_36'
                         WHEN edad <= 45 THEN 'EDAD_37_a_45' ELSE 'EDAD_46_a_85' END
    FROM clean WHERE edad BETWEEN 17 AND 85
    UNION
    SELECT case_id, CASE WHEN cant_personas_a_cargo >= 5 THEN 'CARGO_ALTO_RIESGO'
                         WHEN cant_personas_a_cargo >= 3 THEN 'CARGO_MEDIO_RIESGO'
                         WHEN cant_personas_a_cargo >= 1 THEN 'CARGO_BAJO_RIESGO'
                         WHEN cant_personas_a_cargo = 0 THEN 'CARGO_CERO' ELSE 'CARGO_ERROR_LOGICO' END
    FROM clean),
features AS (
    SELECT case_id, names, {", ".join(VIOLENCE_FLAGS)}, {" + ".join(VIOLENCE_FLAGS)} AS suma_violencia,
           CAST(obra_social = 'si' AS INTEGER) AS obra_social_bin,
           {_encode_yes_no_expr("diagnostico", "consum antidep.", "enfermedad crónica")},
           {", ".join(map(_encode_yes_no_expr, ["tratamiento", "posee_cud", "hijos_pea", "convivencia_pea"]))},
           CASE denuncio WHEN 'no' THEN 1 WHEN 'si' THEN 0 END AS denuncio_target
    FROM clean JOIN (SELECT case_id, list(name ORDER BY name) AS names FROM held GROUP BY 1) USING (case_id))"""

CLEAN_REGISTER = f"{_WITH_CLEAN} SELECT * FROM clean"

FEATURES = f"""{WITH_FEATURES}
SELECT case_id, array_to_string(names, '|') AS indicators, * EXCLUDE (case_id, names) FROM features"""

INDICATOR_TOTALS = f"""{WITH_FEATURES}
SELECT name AS indicator_name, split_part(name, '_', 1) AS prefix, count(case_id) AS n_cases,
       count(*) FILTER (denuncio = 'no') AS n_target
FROM (SELECT name, case_id, denuncio FROM held JOIN clean USING (case_id)
      UNION ALL SELECT unnest(['EDAD_17_a_29', 'EDAD_30_a_36', 'EDAD_37_a_45', 'EDAD_46_a_85']), NULL, NULL)
GROUP BY ALL"""

ZONES = f"""{_WITH_CLEAN},
barrios AS (SELECT 'barrio' AS variable, barrio AS value, count(*) AS n_cases FROM clean GROUP BY ALL)
SELECT value AS barrio, {_WINNING_OUTCOME} AS zone_name, min(rule_id) AS rule_id, n_cases
FROM barrios LEFT JOIN case_rules ON {_RULE_MATCHES} GROUP BY ALL"""

TOP_VALUES = f"""{_WITH_CLEAN},
lists AS (
    SELECT 'profesionales_raw' AS list_name, coalesce(profesionales, 'Nulo (Sin dato)') AS value_text FROM case_register
    UNION ALL SELECT 'profesionales_clean', profesionales FROM clean
    UNION ALL SELECT 'barrio_clean', barrio FROM clean)
SELECT list_name,
       CAST(row_number() OVER (PARTITION BY list_name ORDER BY n_rows DESC, value_text) AS INTEGER) AS ordinal,
       value_text, n_rows
FROM (SELECT *, count(*) AS n_rows FROM lists GROUP BY ALL)
QUALIFY ordinal <= CASE list_name WHEN 'profesionales_raw' THEN 10 ELSE 5 END"""

_MISSING_TOKENS = quote_literals(["", "NA", "N/A", "NaN", "nan", "NULL", "null"])

REGISTER_AFTER_CSV = f"""
SELECT * REPLACE (
    {", ".join(f"CASE WHEN {name} NOT IN ({_MISSING_TOKENS}) THEN {name} END AS {name}" for name in _TEXT_COLUMNS)},
    {", ".join(f"{null_if_nan(name)} AS {name}" for name in _NUMERIC_COLUMNS)})
FROM case_register"""


def _with_levels(text_template: str = "{}") -> str:
    return f"""
WITH cells AS (
    {unpivot("case_register", _TEXT_COLUMNS, text_template, "'text' AS kind, case_id")}
    UNION ALL {unpivot("case_register", VIOLENCE_FLAGS, "CAST({} AS VARCHAR)", "'flag', case_id")}
    UNION ALL {unpivot("case_register", _NUMERIC_COLUMNS, f"CAST({null_if_nan('{}')} + 0 AS VARCHAR)", "'number', case_id")}),
levels AS (
    SELECT variable AS column_name, kind, value, count(*) AS n, min(case_id) AS first_case_id FROM cells GROUP BY ALL),
columns AS (
    SELECT column_name, list_position([{quote_literals(CASE_REGISTER.content)}], column_name) AS ordinal, kind,
           CAST(sum(n) AS BIGINT) AS n_rows, CAST(coalesce(sum(n) FILTER (value IS NOT NULL), 0) AS BIGINT) AS n_filled,
           n_rows - n_filled AS n_missing, count(value) AS n_distinct,
           coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
           first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL AND kind != 'number') AS top_value
    FROM levels GROUP BY column_name, kind)"""


COLUMN_PROFILE = f"{_with_levels()} SELECT * FROM columns"

DISTINCT_VALUES = f"""{_with_levels()}
SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY first_case_id) AS INTEGER) AS ordinal,
       value AS value_text, first_case_id, count(*) OVER (PARTITION BY column_name) AS n_distinct
FROM levels WHERE kind = 'text' AND value IS NOT NULL
QUALIFY n_distinct <= 50 OR ordinal <= 5"""

FREQUENCY_TABLES = f"""{_with_levels()}
SELECT column_name, coalesce(value, 'Nulo (Sin dato)') AS value_text, value IS NULL AS is_null, n AS n_rows,
       {percent("n", "(SELECT count(*) FROM case_register)")} AS pct
FROM levels WHERE kind != 'number'"""

LOW_INFORMATION_COLUMNS = f"""{_with_levels(normalize_text("{}"))}
SELECT column_name, n_distinct AS n_levels, top_count / n_rows AS top_share, n_distinct <= 1 AS is_constant,
       5 * top_count >= 4 * n_rows AS is_dominated, kind = 'text' AND n_distinct > 50 AS is_fragmented
FROM columns"""

FLAG_TOTAL_MISMATCHES = f"""
SELECT *, flag_sum - recorded_total AS difference, count(*) OVER () AS n_checked,
       count(*) FILTER (flag_sum = recorded_total) OVER () AS n_matching
FROM (SELECT case_id, {" + ".join(f"CAST({flag} IS TRUE AS INTEGER)" for flag in VIOLENCE_FLAGS)} AS flag_sum,
             cant_tipos_violencias_por_persona AS recorded_total
      FROM case_register WHERE isfinite(cant_tipos_violencias_por_persona))
QUALIFY flag_sum != recorded_total"""

_COURT_COLUMNS = ("medidas_de_proteccion", "fecha_fin_de_vigencia")
_EVIDENCE_COUNTS = "\nUNION ALL ".join(
    f"""SELECT '{cohort}' AS cohort, '{name}' AS column_name, count(*) AS n_cohort,
           count({name}) FILTER ('{name}' = 'fecha_fin_de_vigencia'
                                 OR lower({name}) NOT IN ('no', 'no ', 'sin datos', 's/d')) AS n_positive
    FROM case_register WHERE denuncio IS NOT DISTINCT FROM {label}"""
    for cohort, label in (("NO", "'NO'"), ("NULO", "NULL"))
    for name in (*_COURT_COLUMNS, "personas_a_cargo", "red_vincular")
)

EVIDENCE_BY_COHORT = (
    f"SELECT *, {percent('n_positive', 'n_cohort')} AS pct FROM ({_EVIDENCE_COUNTS})"
)

LABEL_CONTRADICTIONS = f"""
WITH suspects AS (
    SELECT case_id, denuncio, {", ".join(_COURT_COLUMNS)} FROM case_register WHERE coalesce(denuncio, 'NO') = 'NO')
SELECT variable AS evidence, * EXCLUDE (variable, value), count(*) OVER finding AS n_cases
FROM ({unpivot("suspects", _COURT_COLUMNS, keep="*")})
WHERE value IS NOT NULL
  AND (variable = 'fecha_fin_de_vigencia' OR {normalize_text("value")} NOT IN ('no', 'sin datos', 's/d', ''))
WINDOW finding AS (PARTITION BY variable, value, denuncio)
QUALIFY case_id = min(case_id) OVER finding"""

EXPIRY_TEXT_VALUES = f"""
SELECT value_text, count(*) AS n_rows, value_text LIKE '%hasta%' AND value_text LIKE '%junio%' AS has_rule
FROM (SELECT {normalize_text("fecha_fin_de_vigencia")} AS value_text FROM case_register)
WHERE value_text != 'nan' AND NOT {is_decimal("value_text")}
GROUP BY value_text"""

VIOLENCE_TOTALS = f"""
SELECT variable AS violence, count(*) FILTER (value) AS n_cases
FROM ({unpivot("case_register", VIOLENCE_FLAGS)}) GROUP BY 1"""

EXPIRIES_BY_MONTH = f"""{_WITH_CLEAN}
SELECT CAST(date_trunc('month', DATE '1899-12-30' + CAST(floor(fecha_fin_de_vigencia) AS INTEGER)) AS DATE)
           AS expiry_month, denuncio, count(*) AS n_cases
FROM clean WHERE fecha_fin_de_vigencia <= 2958465 AND medidas_de_proteccion NOT IN ('no', 'desconocida') GROUP BY ALL"""
