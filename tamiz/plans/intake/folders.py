"""Ingest files from landing folders into the table that the intake jobs read."""

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions.sql import with_columns, literal, aliased_columns
from tamiz.operators.joins import lookup
from tamiz.operators.ordering import with_row_numbers
from tamiz.operators.reshape import union_all
from tamiz.plans.tables import SOURCE_FILES
from tamiz.runtime import checkpoint, create_small_df
from tamiz.sources.outputs import JobOutput
from tamiz.sources.paths import (
    CandidatePaths,
    list_directory,
    find_empty_files,
    find_first_existing_path,
    is_directory,
    ensure_directory,
)
from tamiz.sources.tables import to_ddl

_PATH_COLUMNS = ["folder", "file_name"]
_LANDING_FILE_SCHEMA = (
    "folder string, file_name string, epoch_ms bigint, file_bytes binary"
)


def source_folder_intake(
    spark: SparkSession, root: CandidatePaths, output_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest files from the subfolders of ``root`` into ``source_files``, skipping paths already loaded.

    The output directory serves as the data directory for the other intake jobs. New paths get sequential IDs ordered
    by modification time (UTC), folder and file name; only those three columns are sorted, never the file contents.
    Empty files are included and hidden files are skipped. Returns the full table, with each file's size and SHA-256
    in place of its bytes.
    """
    files_df = _read_landing_files(spark, find_first_existing_path(spark, root))
    table_path = JobOutput(spark, "source_folder_intake", output_dir).path(
        f"{SOURCE_FILES.name}.parquet"
    )
    ensure_directory(spark, table_path)

    def read_ingested_files() -> DataFrame:
        return spark.read.schema(to_ddl(SOURCE_FILES.columns)).parquet(table_path)

    new_files_df = checkpoint(
        files_df.select(*_PATH_COLUMNS, "epoch_ms").join(
            read_ingested_files(), _PATH_COLUMNS, "left_anti"
        )
    )
    if not new_files_df.isEmpty():
        max_file_id = (
            read_ingested_files().selectExpr("coalesce(max(file_id), 0)").first()[0]
        )
        numbered_df = with_row_numbers(
            new_files_df, ["epoch_ms", *_PATH_COLUMNS], "number"
        ).select(*_PATH_COLUMNS, "number")
        utc_timestamp_expr = (
            "TIMESTAMP_NTZ '1970-01-01' + epoch_ms * INTERVAL 1 MILLISECOND"
        )
        inserts_df = with_columns(
            lookup(files_df, numbered_df, _PATH_COLUMNS, "inner"),
            file_id=f"number + {max_file_id}",
            modified_at=utc_timestamp_expr,
        )
        inserts_df.select(*SOURCE_FILES.columns).write.mode("append").parquet(
            table_path
        )
    metadata_cols = aliased_columns(
        n_bytes="bigint(length(file_bytes))", sha256="sha2(file_bytes, 256)"
    )
    return read_ingested_files().select(
        "file_id", *_PATH_COLUMNS, "modified_at", *metadata_cols
    )


def _read_landing_files(spark: SparkSession, root: str) -> DataFrame:
    visible_names = (
        name for name in list_directory(spark, root) if not name.startswith((".", "_"))
    )
    folders = {
        name: f"{root}/{name}"
        for name in visible_names
        if is_directory(spark, f"{root}/{name}")
    }
    empty_file_rows = [
        (name, *file, b"")
        for name, folder in folders.items()
        for file in find_empty_files(spark, folder).items()
    ]
    column_exprs = {
        "file_name": "substring_index(path, '/', -1)",
        "epoch_ms": "unix_millis(modificationTime)",
        "file_bytes": "content",
    }
    reader = spark.read.format("binaryFile")
    non_empty_file_dfs = [
        reader.load(folder).select(*aliased_columns(column_exprs, folder=literal(name)))
        for name, folder in folders.items()
    ]
    return union_all(
        [
            create_small_df(spark, empty_file_rows, _LANDING_FILE_SCHEMA),
            *non_empty_file_dfs,
        ]
    )
