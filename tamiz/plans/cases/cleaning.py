"""Clean the manually entered case register using the office's business rules."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions.sql import is_in
from tamiz.operators.cleaning import (
    clean_serial_dates,
    coerce_numeric,
    flags_to_int,
    impute_label_by_rule,
    impute_median,
    normalize_text,
    override_on_keywords,
    recode,
    replace_separators,
    unify_missing,
)
from tamiz.operators.profiling import LevelCounts
from tamiz.operators.rules import Rule, rules_to_replacements
from tamiz.plans.tables import CASE_REGISTER, CASE_RULES, VIOLENCE_FLAGS
from tamiz.runtime import collect_bounded, run_concurrently, repartition_small_scan
from tamiz.sources.csv import read_csv, write_csv
from tamiz.sources.outputs import JobOutput
from tamiz.sources.paths import CandidatePaths

# The label (whether a complaint was filed), and the two columns that can be populated only after a complaint.
LABEL = "denuncio"
PROTECTION_MEASURES = "medidas_de_proteccion"
EXPIRY = "fecha_fin_de_vigencia"

DEPENDANTS = "cant_personas_a_cargo"
TEXT_COLUMNS = CASE_REGISTER.of_type("string")

# Null placeholders used in reports and in the rules, respectively.
NULL_LABEL = "Nulo (Sin dato)"
NULL_AS_TEXT = "nan"

# Columns populated by a form that inserts non-breaking spaces between words.
FOLDED_COLUMNS = (
    "diagnostico",
    "tratamiento",
    "posee_cud",
    "hijos_pea",
    "convivencia_pea",
)

# Columns whose values are used as identifiers and must not contain spaces or slashes.
UNDERSCORED_COLUMNS = (
    "profesionales",
    "motivo_de_consulta",
    "medio_por_el_que_ingresa",
    "nacionalidad",
    "barrio",
    "municipio",
    "localidad",
    "medidas_de_proteccion",
    "personas_a_cargo",
    "red_vincular",
)

# Expiry dates are spreadsheet serial dates. "Until June" means 2025-06-01; anything before 2024-07-01 is stale.
UNTIL_JUNE_WORDS = ("hasta", "junio")
UNTIL_JUNE_SERIAL = 45809
EARLIEST_EXPIRY_SERIAL = 45474

# Label values treated as missing, and cleaned values that indicate no protection measure.
BLANK_LABELS = ("", " ", "nan", "sin dato", "sin datos")
NO_MEASURE_VALUES = ("no", "desconocida")
MEASURE_IN_FORCE = (
    f"{EXPIRY} IS NOT NULL AND NOT {is_in(PROTECTION_MEASURES, NO_MEASURE_VALUES)}"
)

# Rules are maintained manually and compiled into the query plan; a table larger than this indicates an error.
MAX_RULES = 20_000


class CaseRules(NamedTuple):
    """Cleaning and feature encoding rules, keyed by register column."""

    clean: Mapping[str, Sequence[Rule]]
    feature: Mapping[str, Sequence[Rule]]


def read_rules(spark: SparkSession, data_dir: CandidatePaths) -> CaseRules:
    """Load the office's rule table, grouped by stage and source column."""
    rules_by_stage: dict[str, dict[str, list[Rule]]] = {
        stage: {} for stage in CaseRules._fields
    }
    for row in collect_bounded(
        CASE_RULES.read(spark, data_dir), MAX_RULES, "case rules"
    ):
        if row.stage in rules_by_stage and row.source_column in TEXT_COLUMNS:
            rule = Rule(row.rule_id, row.test, row.match_text, row.outcome)
            rules_by_stage[row.stage].setdefault(row.source_column, []).append(rule)
    return CaseRules(**rules_by_stage)


def clean_text(df: DataFrame, cols: Sequence[str], rules: CaseRules) -> DataFrame:
    """Standardize text columns by normalizing case, trimming whitespace and applying the replacement rules."""
    folded_cols = [name for name in cols if name in FOLDED_COLUMNS]
    return (
        df.transform(normalize_text, [name for name in cols if name not in folded_cols])
        .transform(normalize_text, folded_cols, fold_spaces=True)
        .transform(unify_missing, cols, (), NULL_AS_TEXT)
        .transform(
            recode,
            {
                name: rules_to_replacements(rules.clean[name])
                for name in cols
                if name in rules.clean
            },
        )
        .transform(
            replace_separators, [name for name in cols if name in UNDERSCORED_COLUMNS]
        )
    )


def apply_row_level_cleaning(raw: DataFrame, rules: CaseRules) -> DataFrame:
    """Apply all row-level cleaning steps, which covers everything except age imputation.

    A court grants protection only after a complaint, so a missing label is imputed as ``si`` if a measure is in force.
    """
    return (
        normalize_text(raw, [LABEL], strip=False)
        .transform(clean_text, [name for name in TEXT_COLUMNS if name != LABEL], rules)
        .transform(flags_to_int, VIOLENCE_FLAGS)
        .transform(unify_missing, [LABEL], BLANK_LABELS, None)
        .transform(coerce_numeric, [DEPENDANTS], fill=0, as_int=True, strip=False)
        .transform(
            override_on_keywords, EXPIRY, UNTIL_JUNE_WORDS, str(UNTIL_JUNE_SERIAL)
        )
        .transform(
            coerce_numeric, [EXPIRY, "cant_tipos_violencias_por_persona"], strip=False
        )
        .transform(clean_serial_dates, EXPIRY, EARLIEST_EXPIRY_SERIAL)
        .transform(impute_label_by_rule, LABEL, MEASURE_IN_FORCE, yes="si", no="no")
    )


def clean_cases(raw: DataFrame, rules: CaseRules) -> DataFrame:
    """Clean a full scan of the register, imputing missing ages with the median. No rows or columns are dropped."""
    return apply_row_level_cleaning(
        repartition_small_scan(impute_median(raw, "edad", as_int=True)), rules
    )


def case_register_clean(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw register, write value and null counts for the result, and export it as CSV."""
    output = JobOutput(spark, "case_register_clean", output_dir)
    raw = CASE_REGISTER.read(spark, data_dir)
    rules = read_rules(spark, data_dir)
    cleaned = output.write("clean_register", clean_cases(raw, rules))

    def write_reports() -> None:
        level_counts = LevelCounts(cleaned.drop("case_id")).store()
        null_counts = level_counts.summary().select("column_name", "n_missing")
        output.write_all(
            {
                "value_counts": level_counts.frequencies(NULL_LABEL),
                "null_counts": null_counts,
            }
        )

    run_concurrently(
        spark,
        {
            "reports": write_reports,
            "csv": partial(write_csv, cleaned, output.path("clean_register_csv")),
        },
    )
    return cleaned


def case_csv_handoff(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Export the register as CSV and read it back the same way as the downstream stage.

    The ``corrected_register_csv`` directory, where staff can place manually edited files, takes precedence on read.
    """
    output = JobOutput(spark, "case_csv_handoff", output_dir)
    write_csv(
        repartition_small_scan(CASE_REGISTER.read(spark, data_dir)),
        output.path("register_csv"),
    )
    return read_csv(
        spark,
        [output.path("corrected_register_csv"), output.path("register_csv")],
        CASE_REGISTER.columns,
    )
