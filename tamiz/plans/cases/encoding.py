"""Encode cleaned cases as numeric model features."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions.binning import Bands
from tamiz.functions.sql import with_columns, column_list_sql, aliased_columns
from tamiz.operators.cleaning import map_values
from tamiz.operators.features import bin_fixed, bin_thresholds, binarize, row_sum
from tamiz.operators.rules import classify_by_lookup, rule_outcome_expr
from tamiz.operators.selection import select_columns
from tamiz.plans.cases.cleaning import (
    DEPENDANTS,
    EXPIRY,
    LABEL,
    PROTECTION_MEASURES,
    TEXT_COLUMNS,
    CaseRules,
    clean_cases,
    clean_text,
    read_rules,
)
from tamiz.plans.tables import CASE_REGISTER, VIOLENCE_FLAGS
from tamiz.runtime import create_small_df
from tamiz.sources.csv import write_indicator_csv
from tamiz.sources.outputs import JobOutput
from tamiz.sources.paths import CandidatePaths

# The positive class, used for alerting, is a case in which no complaint was filed.
TARGET = "denuncio_target"
TARGET_VALUES = {"no": 1, "si": 0}

# These are known only after a complaint is filed, so using them as features would cause target leakage.
LEAKING_COLUMNS = (LABEL, PROTECTION_MEASURES, EXPIRY)

AGE_EDGES = (17, 29, 36, 45, 85)
AGE_NAMES = ("EDAD_17_a_29", "EDAD_30_a_36", "EDAD_37_a_45", "EDAD_46_a_85")

DEPENDANT_BANDS = Bands(
    uppers=(-1, 0, 2, 4),
    labels=(
        "CARGO_ERROR_LOGICO",
        "CARGO_CERO",
        "CARGO_BAJO_RIESGO",
        "CARGO_MEDIO_RIESGO",
        "CARGO_ALTO_RIESGO",
    ),
)

# Binary encodings for yes/no answers. A named condition counts as a diagnosis; unmapped values become null.
YES_NO = {"si": 1, "no": 0, "desconocido": 0}
ANSWER_ENCODINGS = {
    "diagnostico": {**YES_NO, "consum antidep.": 1, "enfermedad crónica": 1},
    "tratamiento": YES_NO,
    "posee_cud": YES_NO,
    "hijos_pea": YES_NO,
    "convivencia_pea": YES_NO,
}

NUMERIC_FEATURES = (
    *VIOLENCE_FLAGS,
    "suma_violencia",
    "obra_social_bin",
    *(f"{name}_bin" for name in ANSWER_ENCODINGS),
)

# Prefix for the columns that hold indicator names, one per source column.
INDICATOR_COLUMN_PREFIX = "indicator_of_"


def rule_encoded_columns(rules: CaseRules) -> list[str]:
    """Return the names of the text columns encoded by feature rules."""
    return [
        name
        for name in TEXT_COLUMNS
        if name in rules.feature and name not in (*LEAKING_COLUMNS, DEPENDANTS)
    ]


def encode_cases(
    clean_df: DataFrame, rules: CaseRules, id_cols: Sequence[str] = ("case_id",)
) -> DataFrame:
    """Return each case's IDs, one indicator name per categorical column, the numeric features and the target.

    Indicators are stored as names rather than one-hot columns, so the schema doesn't depend on a batch's categories.
    """
    indicator_exprs = {
        INDICATOR_COLUMN_PREFIX + name: rule_outcome_expr(name, rules.feature[name])
        for name in rule_encoded_columns(rules)
    }
    encoded = (
        with_columns(clean_df, indicator_exprs)
        .transform(
            bin_fixed, "edad", AGE_EDGES, AGE_NAMES, f"{INDICATOR_COLUMN_PREFIX}edad"
        )
        .transform(
            bin_thresholds,
            DEPENDANTS,
            DEPENDANT_BANDS,
            INDICATOR_COLUMN_PREFIX + DEPENDANTS,
        )
        .transform(row_sum, VIOLENCE_FLAGS, "suma_violencia")
        .transform(binarize, "obra_social", ["si"], "obra_social_bin")
        .transform(map_values, LABEL, TARGET_VALUES, TARGET)
    )
    for name, mapping in ANSWER_ENCODINGS.items():
        encoded = map_values(encoded, name, mapping, f"{name}_bin")
    return select_columns(
        encoded, [*id_cols, *NUMERIC_FEATURES, TARGET], prefix=INDICATOR_COLUMN_PREFIX
    )


def indicator_columns(encoded: DataFrame) -> list[str]:
    """Return the names of the indicator columns in the output of ``encode_cases``."""
    return [
        name for name in encoded.columns if name.startswith(INDICATOR_COLUMN_PREFIX)
    ]


def indicator_array_expr(encoded: DataFrame) -> str:
    """Return a SQL expression for the array of a case's distinct, non-null indicator names."""
    return f"array_except(array({column_list_sql(indicator_columns(encoded))}), array(string(NULL)))"


def write_wide_features(
    encoded: DataFrame, indicators: Sequence[str], path: str
) -> None:
    """Write encoded cases as CSV with one 0/1 column for each of the ``indicators``."""
    narrow_df = with_columns(encoded, indicators=indicator_array_expr(encoded)).drop(
        *indicator_columns(encoded)
    )
    if leaking_cols := sorted(
        {*narrow_df.columns, *indicators}.intersection(LEAKING_COLUMNS)
    ):
        raise ValueError(
            f"The feature table would leak its label through: {', '.join(leaking_cols)}"
        )
    write_indicator_csv(narrow_df, "indicators", indicators, path)


def count_indicators(encoded: DataFrame) -> DataFrame:
    """Count total and positive (target 1) cases per indicator."""
    exploded = encoded.selectExpr(
        f"explode({indicator_array_expr(encoded)}) AS indicator_name",
        "1 AS n_cases",
        TARGET,
    )
    age_bands = create_small_df(
        encoded.sparkSession,
        [(name, 0, 0) for name in AGE_NAMES],
        exploded.schema.toNullable(),
    )
    agg_exprs = aliased_columns(
        n_cases="sum(n_cases)", n_target=f"count_if({TARGET} = 1)"
    )
    prefix = aliased_columns(prefix="substring_index(indicator_name, '_', 1)")
    return (
        exploded.unionByName(age_bands)
        .groupBy("indicator_name")
        .agg(*prefix, *agg_exprs)
    )


def read_encoded_cases(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Read, clean and encode the register."""
    rules = read_rules(spark, data_dir)
    return encode_cases(clean_cases(CASE_REGISTER.read(spark, data_dir), rules), rules)


def case_features(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Build a numeric feature table from the register and write it as CSV with one column per indicator.

    Returns one row per case with its indicator names, sorted and joined by ``|``.
    """
    output = JobOutput(spark, "case_features", output_dir)
    encoded = output.write("encoded_cases", read_encoded_cases(spark, data_dir))
    reports = {
        "indicator_totals": partial(count_indicators, encoded),
        "target_counts": encoded.groupBy(TARGET).agg(
            *aliased_columns(n_cases="count(*)")
        ),
    }
    indicator_names = sorted(
        output.write_all(reports)["indicator_totals"]
        .select("indicator_name")
        .toArrow()[0]
        .to_pylist()
    )
    write_wide_features(encoded, indicator_names, output.path("features_csv"))
    indicators_expr = (
        f"array_join(sort_array({indicator_array_expr(encoded)}), '|') AS indicators"
    )
    return encoded.selectExpr("case_id", indicators_expr, *NUMERIC_FEATURES, TARGET)


def case_indicator_totals(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Count cases per indicator, to verify the encoding and find categories not yet grouped by a rule."""
    return count_indicators(read_encoded_cases(spark, data_dir))


def case_zone_lookup(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Return the zone, matching rule ID and case count for each cleaned neighbourhood name."""
    rules = read_rules(spark, data_dir)
    raw_counts = (
        CASE_REGISTER.read(spark, data_dir)
        .groupBy("barrio")
        .agg(*aliased_columns(n_cases="count(*)"))
    )
    clean_counts = (
        clean_text(raw_counts, ["barrio"], rules)
        .groupBy("barrio")
        .agg(*aliased_columns(n_cases="sum(n_cases)"))
    )
    zone_lookup = classify_by_lookup(
        clean_counts, "barrio", rules.feature.get("barrio", ()), "zone_name", "rule_id"
    )
    return select_columns(zone_lookup, ["barrio", "zone_name", "rule_id", "n_cases"])
