"""Analysis of passenger satisfaction drivers."""

from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.functions.sql import with_columns, aliased_columns
from tamiz.models.evaluation import auc
from tamiz.models.logistic import logistic_regressions, odds_ratios
from tamiz.models.patterns import COUNT_COL, deduplicate_with_counts, row_weight
from tamiz.operators.correlation import correlation_matrix, trend_lines
from tamiz.operators.features import bin_thresholds, build_design_matrix
from tamiz.operators.narrowing import pack_columns, unpack_columns
from tamiz.operators.reshape import finite_values, fill_missing_groups, to_long
from tamiz.operators.segments import crosstab_percent, group_rate, pivot_mean
from tamiz.operators.selection import filter_rows, head, select_columns
from tamiz.plans.flights.cleaning import (
    BAND_COLUMNS,
    CONTENT_COLUMNS,
    IS_ADULT,
    RATING_BANDS,
    TARGET,
    cleaning_funnel,
    filter_complete_adults,
    count_response_occurrences,
    enrich_responses,
    read_labelled_responses,
    survey_clean,
)
from tamiz.plans.tables import FLIGHT_SURVEYS, RATINGS
from tamiz.runtime import checkpoint, scratch_tables
from tamiz.sources.outputs import JobOutput
from tamiz.sources.paths import CandidatePaths
from tamiz.streaming.feeds import (
    process_available_batches,
    deduplicate_stream,
    stream_table,
)
from tamiz.streaming.sinks import RunningTotalsTable

PASSENGER_ATTRIBUTES = ("gender", "customer_type", "type_of_travel", "travel_class")

# The two services most correlated with satisfaction, and the segments used to analyse them.
TOP_SERVICES = ("online_boarding", "inflight_entertainment")
SEGMENTS = (
    "customer_type",
    "type_of_travel",
    "travel_class",
    "distance_band",
    "age_band",
)

# Known levels of each factor, with the reference level first.
FACTOR_LEVELS = {
    "customer_type": ("disloyal customer", "loyal customer"),
    "type_of_travel": ("business travel", "personal travel"),
    "travel_class": ("business", "eco", "eco plus"),
}


def satisfaction_drivers(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Build and write the satisfaction driver reports from raw responses, deduplicating only once.

    Count-based reports also share a small table pre-aggregated by passenger attributes, bands and label.
    Returns the satisfaction rate by segment and rating band for each top service.
    """
    raw = FLIGHT_SURVEYS.read(spark, data_dir)
    with scratch_tables(spark) as materialize:
        occurrences = materialize(count_response_occurrences(raw))
        clean = enrich_responses(filter_rows(occurrences, IS_ADULT))
        banded = with_columns(
            clean, {service: RATING_BANDS.label(service) for service in TOP_SERVICES}
        )
        counts = deduplicate_with_counts(
            banded,
            [
                *PASSENGER_ATTRIBUTES,
                *BAND_COLUMNS,
                *TOP_SERVICES,
                "satisfaction",
                TARGET,
            ],
        )
        reports = {
            "cleaning_funnel": partial(cleaning_funnel, raw, occurrences),
            "satisfaction_by_trait": partial(_build_crosstabs, counts),
            "ratings_by_correlation": partial(_rank_ratings, clean),
            "segment_rates": partial(_compute_segment_rates, counts),
        }
        for keys in combinations(("age_band", "type_of_travel", "travel_class"), 2):
            reports["mean_by_" + "_and_".join(keys)] = partial(
                group_rate, counts, keys, TARGET, COUNT_COL
            )
        tables = JobOutput(spark, "satisfaction_drivers", output_dir).write_all(reports)
    correlations = tables["ratings_by_correlation"].selectExpr(
        "service", "r AS service_r"
    )
    return tables["segment_rates"].join(F.broadcast(correlations), "service")


def survey_satisfaction_crosstabs(
    spark: SparkSession, data_dir: CandidatePaths
) -> DataFrame:
    """Cross-tabulate each passenger attribute and band against satisfaction, with counts and row percentages."""
    return _build_crosstabs(survey_clean(spark, data_dir))


def survey_satisfaction_pivot(
    spark: SparkSession, data_dir: CandidatePaths
) -> DataFrame:
    """Pivot mean satisfaction: age band by class, age band by travel type and travel type by class."""
    pivot_axes = [
        ("age_band", "travel_class"),
        ("age_band", "type_of_travel"),
        ("type_of_travel", "travel_class"),
    ]
    structs = ", ".join(
        f"struct('{row}' AS a, {row} AS b, concat('{col}=', {col}) AS c)"
        for row, col in pivot_axes
    )
    long_df = read_labelled_responses(spark, data_dir).selectExpr(
        TARGET, f"inline(array({structs})) AS (row_variable, row_level, heading)"
    )
    column_names = {
        f"{col}={level}": level.replace(" ", "_")
        for _, col in pivot_axes
        for level in FACTOR_LEVELS[col]
    }
    wide_df = pivot_mean(
        long_df, ["row_variable", "row_level"], "heading", TARGET, list(column_names)
    )
    return wide_df.withColumnsRenamed(column_names)


def survey_service_correlations(
    spark: SparkSession, data_dir: CandidatePaths
) -> DataFrame:
    """Compute the correlation matrix of the 14 ratings and satisfaction."""
    return correlation_matrix(
        survey_clean(spark, data_dir, narrow=True), [*RATINGS, TARGET]
    )


def survey_rating_auc(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Rank the ratings by their exact ROC AUC as univariate predictors of satisfaction."""
    ratings = finite_values(read_labelled_responses(spark, data_dir), RATINGS, [TARGET])
    auc_scores = auc(
        ratings.withColumnRenamed("variable", "service"), TARGET, "value", ["service"]
    )
    ranked = _rank_descending(
        fill_missing_groups(
            auc_scores, "service", RATINGS, ["n_positive", "n_negative"]
        ),
        "auc",
    )
    return select_columns(ranked, [*auc_scores.columns, "ordinal"])


def satisfaction_logistic_fit(
    spark: SparkSession, data_dir: CandidatePaths
) -> DataFrame:
    """Fit a logistic regression of satisfaction on passenger attributes and ratings."""
    matrix = checkpoint(
        build_design_matrix(
            survey_clean(spark, data_dir), TARGET, RATINGS, FACTOR_LEVELS
        )
    )
    fits = logistic_regressions(
        matrix,
        TARGET,
        {"satisfaction": [name for name in matrix.columns if name != TARGET]},
    )
    return select_columns(
        odds_ratios(spark, fits),
        ["term", "estimate", "std_error", "odds_ratio", "n_rows"],
    )


def satisfaction_rates_stream(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update satisfaction rates by travel type, class and online-boarding rating band.

    Duplicates can arrive arbitrarily late, so the deduplication state retains every counted response in packed form.
    """
    output = JobOutput(spark, "satisfaction_rates_stream", output_dir)
    keys = dict.fromkeys(["type_of_travel", "travel_class", "boarding_band"], "string")
    rates = RunningTotalsTable(
        spark,
        output.path("rates"),
        keys,
        ["n_rows", "n_satisfied"],
        {"satisfied_rate": "n_satisfied / n_rows"},
    )
    response_stream = select_columns(
        filter_complete_adults(stream_table(FLIGHT_SURVEYS, data_dir, output)),
        CONTENT_COLUMNS,
    )
    # Leave the label unpacked so Spark can filter out responses with a null target before the shuffle.
    deduplicated = deduplicate_stream(
        pack_columns(response_stream, keep=["satisfaction"])
    )
    enriched = enrich_responses(
        unpack_columns(deduplicated, dict(response_stream.dtypes))
    )
    enriched = bin_thresholds(
        enriched, "online_boarding", RATING_BANDS, "boarding_band"
    )
    increments = enriched.select(
        *keys, *aliased_columns(n_rows="1L", n_satisfied=f"bigint({TARGET})")
    ).filter("n_satisfied IS NOT NULL")
    process_available_batches(increments, rates.add, output)
    return rates.read()


def _build_crosstabs(responses: DataFrame) -> DataFrame:
    weighted = with_columns(responses, weight=row_weight(responses))
    long_df = to_long(
        weighted,
        ["satisfaction", "weight"],
        [*PASSENGER_ATTRIBUTES, *BAND_COLUMNS],
        values_to="level_name",
    )
    return crosstab_percent(
        long_df, ["variable", "level_name"], "satisfaction", "weight"
    )


def _rank_ratings(clean: DataFrame) -> DataFrame:
    return _rank_descending(
        trend_lines(clean, TARGET, RATINGS).selectExpr("variable AS service", "r"), "r"
    )


def _rank_descending(service_metrics: DataFrame, metric_col: str) -> DataFrame:
    with_sort_key = with_columns(
        service_metrics, _key=f"coalesce(-{metric_col}, double('inf'))"
    )
    return head(with_sort_key, len(RATINGS), ["_key", "service"]).drop("_key")


def _compute_segment_rates(counts: DataFrame) -> DataFrame:
    by_service = to_long(
        counts, [TARGET, COUNT_COL, *SEGMENTS], TOP_SERVICES, "service", "rating_band"
    )
    by_segment = to_long(
        by_service,
        [TARGET, COUNT_COL, "service", "rating_band"],
        SEGMENTS,
        "segment",
        "level_name",
    )
    rates = group_rate(
        by_segment,
        ["service", "segment", "level_name", "rating_band"],
        TARGET,
        COUNT_COL,
    )
    return rates.drop("n_positive").withColumnRenamed("rate", "satisfied_rate")
