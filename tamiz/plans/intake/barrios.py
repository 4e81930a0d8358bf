"""Ingest neighbourhood files into keyed tables. Each file is either loaded in full or rejected."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions.numbers import parse_as
from tamiz.functions.sql import with_columns, case_when, literal, aliased_columns
from tamiz.operators.changes import (
    first_reason_per_statement,
    find_malformed_statements,
    refused_inserts,
    with_reason,
    drop_rejected_statements,
)
from tamiz.operators.joins import skew_aware_join
from tamiz.plans.intake.exports import read_delivered_files
from tamiz.plans.tables import SOURCE_FILES
from tamiz.runtime import checkpoint, run_concurrently
from tamiz.sources.catalog import append_table, replace_table
from tamiz.sources.delimited import split_plain_lines
from tamiz.sources.files import with_text
from tamiz.sources.json import explode_json_array
from tamiz.sources.outputs import JobOutput
from tamiz.sources.paths import CandidatePaths
from tamiz.sources.tables import Columns
from tamiz.streaming.feeds import process_available_batches, stream_table
from tamiz.streaming.sinks import AppendTable, UpsertTable

KEY = ["id_barrio"]

# City neighbourhood schema, and each column's JSON path within an element of the "features" array.
CITY_COLUMNS = {"id_barrio": "bigint", "nombre_barrio": "string", "comuna": "int"}
CITY_PATHS = {
    "id_barrio": "properties.id",
    "nombre_barrio": "properties.nombre",
    "comuna": "properties.comuna",
}

# Province neighbourhood schema, in CSV field order.
PROVINCE_COLUMNS = {
    "id_barrio": "bigint",
    "tipo_objeto": "string",
    "nombre_barrio": "string",
}

MAX_LENGTHS = {"tipo_objeto": 50, "nombre_barrio": 100}


def parse_city_records(files: DataFrame) -> DataFrame:
    """Parse JSON files into typed neighbourhood records, setting ``problem`` on rows that invalidate their file."""
    elements = explode_json_array(
        with_text(files).select("file_id", "file_text"),
        "file_text",
        "features",
        CITY_PATHS,
    )
    return _cast_and_validate(
        with_columns(elements, problem="if(is_valid, NULL, 'not_json')").drop(
            "is_valid"
        ),
        CITY_COLUMNS,
    )


def parse_province_records(files: DataFrame) -> DataFrame:
    """Parse CSV files into typed neighbourhood records, setting ``problem`` on rows that invalidate their file."""
    lines = split_plain_lines(
        files.select("file_id", "modified_at", "file_bytes"), list(PROVINCE_COLUMNS)
    )
    return _cast_and_validate(lines, PROVINCE_COLUMNS)


def barrios_json_load(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Append the city JSON files to a staging table, rejecting files that are invalid or duplicate an earlier key.

    The load is idempotent: rerunning with the same ``output_dir`` appends only missing rows.
    """
    output = JobOutput(spark, "barrios_json_load", output_dir)
    table = output.table("stage", "barrios", {**CITY_COLUMNS, "file_id": "bigint"})
    records = checkpoint(
        parse_city_records(read_delivered_files(spark, data_dir, "barrios_json"))
    )
    existing_keys = spark.table(table).selectExpr(*KEY, "file_id AS loaded_from")
    key_conflicts = skew_aware_join(records, existing_keys, KEY, "inner").filter(
        "file_id != loaded_from"
    )
    errors = [
        _get_validation_errors(records),
        with_reason(key_conflicts, "file_id", "existing_key"),
    ]
    return _load_valid_files(
        records, errors, lambda df: append_table(df, table, KEY), output
    )


def barrios_csv_reload(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the province table from CSV files, rejecting files that are invalid or duplicate an earlier key."""
    output = JobOutput(spark, "barrios_csv_reload", output_dir)
    table = output.table(
        "stage", "barrios_provincia", {**PROVINCE_COLUMNS, "file_id": "bigint"}
    )
    records = checkpoint(
        parse_province_records(read_delivered_files(spark, data_dir, "barrios_csv"))
    )
    return _load_valid_files(
        records,
        [_get_validation_errors(records)],
        lambda df: replace_table(df, table, KEY),
        output,
    )


def barrios_upsert_stream(
    spark: SparkSession, data_dir: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming files into the province table, keeping each key's row from the most recently modified file."""
    output = JobOutput(spark, "barrios_upsert_stream", output_dir)
    columns = {**PROVINCE_COLUMNS, "file_id": "bigint", "modified_at": "timestamp_ntz"}
    barrios = UpsertTable(
        spark,
        output.path("barrios_provincia"),
        columns,
        KEY,
        ["modified_at", "file_id"],
        last=True,
    )
    rejected_files = AppendTable(
        spark, output.path("faulty_files"), {"file_id": "bigint", "reason": "string"}
    )

    def upsert_batch(files: DataFrame, batch_id: int) -> None:
        records = checkpoint(parse_province_records(files))
        errors = first_reason_per_statement(
            [
                _get_validation_errors(records),
                find_malformed_statements(records, KEY, "file_id"),
            ],
            "file_id",
        )
        barrios.merge(
            drop_rejected_statements(
                records, rejected_files.append(errors, batch_id), "file_id"
            ),
            batch_id,
        )

    process_available_batches(
        stream_table(SOURCE_FILES, data_dir, output).filter("folder = 'barrios_csv'"),
        upsert_batch,
        output,
    )
    return barrios.read()


def whole_text_files(spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
    """Read each neighbourhood file as a single string and flag files that are not valid UTF-8."""
    files = with_text(
        SOURCE_FILES.read(spark, data_dir).filter(
            "folder IN ('barrios_json', 'barrios_csv')"
        )
    )
    newline_count = (
        r"octet_length(file_text) - octet_length(replace(file_text, '\n', ''))"
    )
    return files.select(
        "file_id",
        "file_name",
        *aliased_columns(
            n_bytes="bigint(length(file_bytes))",
            is_utf8="file_text IS NOT NULL",
            file_text="file_text",
            n_chars="bigint(length(file_text))",
            n_lines=rf"bigint({newline_count} + int(file_text != '' AND NOT endswith(file_text, '\n')))",
        ),
    )


def _load_valid_files(
    records: DataFrame,
    errors: list[DataFrame],
    load_fn: Callable[[DataFrame], DataFrame],
    output: JobOutput,
) -> DataFrame:
    rejected_files = refused_inserts(None, records, KEY, "file_id", errors)
    writes = {
        "load": lambda: load_fn(
            drop_rejected_statements(records, rejected_files, "file_id")
        ),
        "report": lambda: output.write("refused_files", rejected_files),
    }
    return run_concurrently(output.spark, writes)["load"]


def _cast_and_validate(raw: DataFrame, columns: Columns) -> DataFrame:
    """Cast string columns to their target types and record each row's first type or length error in ``problem``."""
    casts = {
        name: parse_as(name, sql_type)
        for name, sql_type in columns.items()
        if sql_type != "string"
    }
    max_lengths = {
        name: limit for name, limit in MAX_LENGTHS.items() if name in columns
    }
    checks = [
        (f"{name} IS NOT NULL AND {expr} IS NULL", literal(f"bad_{name}"))
        for name, expr in casts.items()
    ]
    checks += [
        (f"length({name}) > {limit}", literal(f"long_{name}"))
        for name, limit in max_lengths.items()
    ]
    return with_columns(raw, casts, problem=f"coalesce(problem, {case_when(checks)})")


def _get_validation_errors(records: DataFrame) -> DataFrame:
    return records.filter("problem IS NOT NULL").selectExpr(
        "file_id", "problem AS reason"
    )
