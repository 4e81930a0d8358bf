"""Ingest workbooks and CSV exports into typed tables, quarantining input that cannot be parsed."""

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions.sql import is_in
from tamiz.plans.tables import CASE_REGISTER, FLIGHT_SURVEYS, SHOPPERS, SOURCE_FILES
from tamiz.runtime import repartition_small_scan
from tamiz.sources.delimited import ParseResult, infer_csv_schemas, parse_csv
from tamiz.sources.outputs import JobOutput
from tamiz.sources.paths import CandidatePaths
from tamiz.sources.workbooks import parse_workbooks

SHOPPER_COLUMNS = {
    name.removesuffix("_usd"): sql_type for name, sql_type in SHOPPERS.columns.items()
}

# The only header that doesn't match its column name after normalization (lowercase and underscores).
SHOPPER_HEADER_NAMES = {"purchase_amount_(usd)": "purchase_amount"}


def read_delivered_files(
    spark: SparkSession, data_dir: CandidatePaths, *folders: str
) -> DataFrame:
    """Read the source files in the given landing folders."""
    return repartition_small_scan(
        SOURCE_FILES.read(spark, data_dir).filter(is_in("folder", folders))
    )


def parse_case_workbooks(spark: SparkSession, data_dir: CandidatePaths) -> ParseResult:
    """Parse the case workbooks using the case register schema."""
    return parse_workbooks(
        read_delivered_files(spark, data_dir, "case_workbooks"), CASE_REGISTER.content
    )


def case_workbook_ingest(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Ingest the case workbooks into one typed table and report unreadable files."""
    return _write_parsed(
        parse_case_workbooks(spark, data_dir),
        JobOutput(spark, "case_workbook_ingest", output_dir),
    )


def survey_csv_ingest(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Ingest passenger survey CSVs into one typed table, mapping columns by position, and report bad records."""
    parsed = parse_csv(
        read_delivered_files(spark, data_dir, "survey_csv"), FLIGHT_SURVEYS.columns
    )
    return _write_parsed(parsed, JobOutput(spark, "survey_csv_ingest", output_dir))


def shopper_csv_ingest(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Ingest shopper CSVs into one typed table, ignoring header case and order, and report bad records."""
    parsed = parse_csv(
        read_delivered_files(spark, data_dir, "shopper_csv"),
        SHOPPER_COLUMNS,
        SHOPPER_HEADER_NAMES,
    )
    return _write_parsed(parsed, JobOutput(spark, "shopper_csv_ingest", output_dir))


def csv_schema_inference(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Report each CSV export's column names, inferred types and null counts to help detect schema drift."""
    return infer_csv_schemas(
        read_delivered_files(spark, data_dir, "survey_csv", "shopper_csv")
    )


def _write_parsed(parsed: ParseResult, output: JobOutput) -> DataFrame:
    return output.write_all(parsed._asdict())["rows"]
