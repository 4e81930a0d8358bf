"""Survey cleaning: drop incomplete responses, deduplicate and filter to adults."""

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions.binning import Bands
from tamiz.functions.sql import with_columns, quote_identifiers, aliased_columns
from tamiz.operators.cleaning import map_values, normalize_text
from tamiz.operators.narrowing import pack_columns, unpack_columns
from tamiz.operators.selection import (
    dedupe_rows,
    drop_columns,
    drop_null_rows,
    filter_rows,
)
from tamiz.plans.tables import FLIGHT_SURVEYS
from tamiz.runtime import create_small_df
from tamiz.sources.paths import CandidatePaths

TEXT_COLUMNS = FLIGHT_SURVEYS.of_type("string")

# Deduplication key: rows that match on all of these columns are duplicates.
CONTENT_COLUMNS = [name for name in FLIGHT_SURVEYS.columns if name != "row_no"]

IS_ADULT = "age >= 18"

TARGET = "satisfaction_bin"
TARGET_VALUES = {"satisfied": 1, "neutral or dissatisfied": 0}

# Band thresholds are in years, miles, minutes and rating points, respectively.
AGE_BANDS = Bands((35, 65), ("Jovenes", "Adultos", "Adultos mayores"))
DISTANCE_BANDS = Bands((1500, 3000), ("Corto", "Medio", "Largo"))
DELAY_BANDS = Bands(
    (15, 60, 180),
    ("Leve (1–15 min)", "Moderada (16–60)", "Significativa (61–180)", "Severa (>180)"),
    exact={0: "Sin demora"},
)
RATING_BANDS = Bands((2, 4), ("Bajo", "Medio", "Alto"))

BAND_COLUMNS = {
    "age_band": AGE_BANDS.label("age"),
    "distance_band": DISTANCE_BANDS.label("flight_distance"),
    "departure_band": DELAY_BANDS.label("departure_delay"),
    "arrival_band": DELAY_BANDS.label("arrival_delay"),
}


def filter_complete_adults(raw: DataFrame) -> DataFrame:
    """Return responses from adults that have no missing values."""
    return filter_rows(drop_null_rows(raw), IS_ADULT)


def enrich_responses(deduplicated: DataFrame) -> DataFrame:
    """Lowercase the text columns and add the binary target and band columns.

    Deduplicate first: responses that differ only in case count as distinct.
    """
    normalized = normalize_text(
        drop_columns(deduplicated, ["passenger_id"]), TEXT_COLUMNS, strip=False
    )
    return with_columns(
        map_values(normalized, "satisfaction", TARGET_VALUES, TARGET), BAND_COLUMNS
    )


def count_response_occurrences(raw: DataFrame) -> DataFrame:
    """Return each distinct complete response, regardless of passenger age, with its row count in ``copies``."""
    return (
        drop_null_rows(raw)
        .groupBy(*quote_identifiers(CONTENT_COLUMNS))
        .agg(*aliased_columns(copies="count(*)"))
    )


def cleaning_funnel(raw: DataFrame, copies: DataFrame) -> DataFrame:
    """Count the rows remaining after each cleaning step. ``copies`` must be ``count_response_occurrences(raw)``."""
    count_exprs = aliased_columns(
        complete="coalesce(sum(copies), 0)",
        distinct="count(*)",
        adult=f"count_if({IS_ADULT})",
    )
    row_counts = {"raw": raw.count(), **copies.select(*count_exprs).first().asDict()}
    input_counts = [row_counts["raw"], *row_counts.values()]
    rows = [
        (i, name, n_rows, input_counts[i] - n_rows)
        for i, (name, n_rows) in enumerate(row_counts.items())
    ]
    return create_small_df(
        raw.sparkSession,
        rows,
        "step_no int, step_name string, n_rows bigint, n_removed bigint",
    )


def survey_clean(
    spark: SparkSession, data_dir: CandidatePaths, *, narrow: bool = False
) -> DataFrame:
    """Return complete, deduplicated responses from adults, with a binary target and binned age, distance and delays.

    With ``narrow``, columns are packed before deduplication. The result is the same, with less shuffle and memory
    use at the cost of more CPU.
    """
    adults = filter_complete_adults(FLIGHT_SURVEYS.read(spark, data_dir))
    if not narrow:
        return enrich_responses(dedupe_rows(adults, position="row_no"))
    deduplicated = dedupe_rows(pack_columns(adults, keep=["row_no"]), position="row_no")
    return enrich_responses(unpack_columns(deduplicated, dict(adults.dtypes)))


def read_labelled_responses(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Return cleaned responses with a non-null satisfaction target."""
    return survey_clean(spark, data_dir).filter(f"{TARGET} IS NOT NULL")


def survey_cleaning_funnel(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Report how many rows each cleaning step removes."""
    raw = FLIGHT_SURVEYS.read(spark, data_dir)
    return cleaning_funnel(raw, count_response_occurrences(raw))
