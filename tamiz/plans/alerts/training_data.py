"""Feature table used by the alert models for training and scoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions.sql import any_of, quote_identifiers, literal, aliased_columns
from tamiz.models.split import with_balanced_weights, stratified_split
from tamiz.plans.cases.cleaning import CaseRules, apply_row_level_cleaning, read_rules
from tamiz.plans.cases.encoding import (
    INDICATOR_COLUMN_PREFIX,
    NUMERIC_FEATURES,
    TARGET,
    encode_cases,
    rule_encoded_columns,
)
from tamiz.plans.tables import CASE_REGISTER
from tamiz.runtime import checkpoint, repartition_small_scan
from tamiz.sources.paths import CandidatePaths

# Model inputs: numeric features and case-sensitive indicator names. The corresponding column names are lowercase.
MODEL_INPUTS = (
    "VIV_DESCONOCIDO",
    "psicologica",
    "BA_DESCONOCIDO",
    "NE_SECUNDARIO",
    "SL_INFORMAL",
    "convivencia_pea_bin",
    "SL_DESCONOCIDO",
    "RV_parientes_convivientes",
    "tratamiento_bin",
    "diagnostico_bin",
    "suma_violencia",
    "fisica",
    "RV_desconocido",
    "PER_desconocido",
    "NE_OTROS",
)
FEATURES = tuple(name.lower() for name in MODEL_INPUTS)

SEED = 42
TRAIN_FRACTION = 0.8
FOLDS = 5


def build_model_table(
    encoded: DataFrame, rules: CaseRules, id_cols: Sequence[str] = ("case_id",)
) -> DataFrame:
    """Select the ID columns, model features and target from encoded cases. Features are never null."""

    def build_feature_expr(name: str) -> str:
        if name in NUMERIC_FEATURES:
            return f"coalesce({name}, 0)"
        # Reference only columns whose rules can produce this indicator, so Spark can skip reading and cleaning the rest.
        source_cols = [
            c
            for c in rule_encoded_columns(rules)
            if any(rule.can_give(name) for rule in rules.feature[c])
        ]
        return f"int({any_of(f'{INDICATOR_COLUMN_PREFIX}{source_col} <=> {literal(name)}' for source_col in source_cols)})"

    return encoded.select(
        *quote_identifiers(id_cols),
        *aliased_columns(dict(zip(FEATURES, map(build_feature_expr, MODEL_INPUTS)))),
        TARGET,
    )


def build_model_table_from_raw(
    raw: DataFrame, rules: CaseRules, id_cols: Sequence[str] = ("case_id",)
) -> DataFrame:
    """Build the model table from raw cases using only projections, so it works for both batch and streaming input."""
    return build_model_table(
        encode_cases(apply_row_level_cleaning(raw, rules), rules, id_cols),
        rules,
        id_cols,
    )


def split_labelled(cases: DataFrame) -> DataFrame:
    """Split labelled cases into stratified ``train`` and ``test`` sets, assigning a ``fold`` to each training row."""
    labelled = checkpoint(cases.filter(f"{TARGET} IS NOT NULL"))
    return stratified_split(labelled, TARGET, "case_id", TRAIN_FRACTION, SEED, FOLDS)


def alert_model_table(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Return the 15 model features and the target for each case. The target is 1 if no complaint was filed."""
    return build_model_table_from_raw(
        repartition_small_scan(CASE_REGISTER.read(spark, data_dir)),
        read_rules(spark, data_dir),
    )


def alert_split_and_weights(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Return a stratified 80/20 split of the labelled cases, with stratified folds and balanced class weights."""
    split_df = split_labelled(
        alert_model_table(spark, data_dir).select("case_id", TARGET)
    )
    return with_balanced_weights(split_df, TARGET, among="split_name = 'train'")
