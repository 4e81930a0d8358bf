"""Profile the shopper export and prepare it for reporting."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions.sql import with_columns, literal
from tamiz.operators.cleaning import impute_group_median, map_values
from tamiz.operators.consistency import columns_equal
from tamiz.operators.features import (
    bin_quantile,
    get_distinct_levels,
    deduplicate_names,
)
from tamiz.operators.profiling import (
    describe_categorical,
    describe_numeric,
    null_counts,
)
from tamiz.operators.reshape import union_with_labels, union_all
from tamiz.operators.selection import (
    drop_columns,
    missing_value_conditions,
    select_columns,
    snake_case_columns,
)
from tamiz.plans.intake.exports import SHOPPER_COLUMNS, SHOPPER_HEADER_NAMES
from tamiz.plans.tables import SHOPPERS
from tamiz.runtime import run_concurrently
from tamiz.sources.csv import write_csv
from tamiz.sources.delimited import parse_csv
from tamiz.sources.files import read_files
from tamiz.sources.outputs import JobOutput
from tamiz.sources.paths import CandidatePaths

# Labels for the age quartiles, youngest first.
AGE_GROUPS = ("Young Adult", "Adult", "Middle-aged", "Senior")

# Days between purchases for each stated frequency.
FREQUENCY_DAYS = {
    "Weekly": 7,
    "Fortnightly": 14,
    "Bi-Weekly": 14,
    "Monthly": 30,
    "Quarterly": 90,
    "Every 3 Months": 90,
    "Annually": 365,
}


def prepare_shoppers(raw_df: DataFrame, exact: bool = True) -> DataFrame:
    """Impute ratings by category median, add age groups and purchase intervals, and drop the redundant promo column."""
    return (
        snake_case_columns(raw_df, {"purchase_amount_usd": "purchase_amount"})
        .transform(bin_quantile, "age", AGE_GROUPS, "age_group", exact)
        .transform(impute_group_median, "review_rating", ["category"], exact)
        .transform(
            map_values,
            "frequency_of_purchases",
            FREQUENCY_DAYS,
            "purchase_frequency_days",
        )
        .transform(drop_columns, ["promo_code_used"])
    )


def shopper_prepare(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Prepare the export and write it as CSV, with reports on null counts and promo column redundancy."""
    raw_df = SHOPPERS.read(spark, data_dir)
    prepared_df = prepare_shoppers(raw_df)
    _write_outputs(raw_df, prepared_df, JobOutput(spark, "shopper_prepare", output_dir))
    return prepared_df


def shopper_export_run(
    spark: SparkSession, exports_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Convert a folder of raw CSV exports to a clean CSV, matching columns by header name and preserving extra columns.

    Bad records are written to ``bad_records``. Returns the prepared records with their source file name and their
    extra fields as sorted, ``|``-delimited ``name=value`` pairs. In the CSV, each extra field has its own column.
    """
    output = JobOutput(spark, "shopper_export_run", output_dir)
    files_df = with_columns(
        read_files(spark, exports_dir), file_id="substring_index(file_id, '/', -1)"
    )
    parse_result = parse_csv(
        files_df, SHOPPER_COLUMNS, SHOPPER_HEADER_NAMES, others="_others"
    )
    raw_df, rejected_df = (
        df.withColumnRenamed("file_id", "file_name") for df in parse_result
    )
    output.write("bad_records", rejected_df)

    prepared_df = prepare_shoppers(raw_df)
    extra_keys = get_distinct_levels(
        raw_df.selectExpr("explode(map_keys(_others)) AS name"), "name"
    )
    extra_cols = deduplicate_names(extra_keys, prepared_df.columns)
    extra_col_exprs = {
        col_name: f"_others[{literal(key)}]"
        for col_name, key in zip(extra_cols, extra_keys)
    }
    _write_outputs(
        *(
            with_columns(df, extra_col_exprs).drop("_others")
            for df in (raw_df, prepared_df)
        ),
        output,
    )

    non_null_entries_expr = "array_sort(map_entries(map_filter(_others, (name, value) -> value IS NOT NULL)))"
    other_fields_expr = f"nullif(concat_ws('|', transform({non_null_entries_expr}, field -> field.key || '=' || field.value)), '')"
    return with_columns(prepared_df, other_fields=other_fields_expr).drop("_others")


def shopper_fill_approx(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Impute ratings and assign age groups using approximate quantiles, which avoid a sort at any cardinality."""
    raw_df = SHOPPERS.read(spark, data_dir)
    prepared_df = prepare_shoppers(
        with_columns(
            raw_df, was_missing=missing_value_conditions(raw_df)["review_rating"]
        ),
        exact=False,
    )
    return select_columns(
        prepared_df,
        ["customer_id", "age", "category", "was_missing", "review_rating", "age_group"],
    )


def shopper_describe(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Return summary statistics: top values for string columns, moments and quartiles for numeric columns."""
    shoppers_df = drop_columns(SHOPPERS.read(spark, data_dir), ["customer_id"])
    numeric_summary_df = with_columns(
        describe_numeric(shoppers_df), n_missing=f"{shoppers_df.count()}L - n_values"
    )
    return union_all([describe_categorical(shoppers_df), numeric_summary_df])


def shopper_redundant_columns(
    spark: SparkSession, data_dir: CandidatePaths
) -> DataFrame:
    """Compare each pair of string columns for equality to identify redundant columns before dropping them."""
    return columns_equal(
        SHOPPERS.read(spark, data_dir), sorted(SHOPPERS.of_type("string"))
    )


def _write_outputs(
    raw_df: DataFrame, prepared_df: DataFrame, output: JobOutput
) -> None:
    reports = {
        "null_counts": lambda: union_with_labels(
            {"before": null_counts(raw_df), "after": null_counts(prepared_df)},
            "filling",
        ),
        "promo_redundancy": partial(
            columns_equal, raw_df, ["discount_applied", "promo_code_used"]
        ),
    }
    write_prepared_csv = partial(write_csv, prepared_df, output.path("shoppers_csv"))
    run_concurrently(
        output.spark,
        {"reports": partial(output.write_all, reports), "csv": write_prepared_csv},
    )
