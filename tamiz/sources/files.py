"""Load raw files as DataFrame rows with ``file_id`` and ``file_bytes`` columns.

The delimited text, JSON and workbook readers all start from this schema, whether the files come from a directory or
a table. This lets them validate each file independently and report which one caused an error.
"""

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions.sql import with_columns, literal
from tamiz.sources.paths import CandidatePaths, find_first_existing_path

_BYTE_ORDER_MARK = literal("\ufeff")


def read_files(spark: SparkSession, candidates: CandidatePaths) -> DataFrame:
    """Read the first existing candidate path into one row per file, using the file path as ``file_id``."""
    files_df = spark.read.format("binaryFile").load(
        find_first_existing_path(spark, candidates)
    )
    return files_df.selectExpr(
        "path AS file_id", "modificationTime AS modified_at", "content AS file_bytes"
    )


def with_text(files_df: DataFrame) -> DataFrame:
    """Add ``file_text``: the decoded content without a leading byte-order mark, or null if it isn't valid UTF-8."""
    decoded_df = with_columns(
        files_df, file_text="try_validate_utf8(string(file_bytes))"
    )
    return with_columns(
        decoded_df,
        file_text=f"if(startswith(file_text, {_BYTE_ORDER_MARK}), substr(file_text, 2), file_text)",
    )


def read_whole_text(spark: SparkSession, candidates: CandidatePaths) -> DataFrame:
    """Read each file as a single string."""
    return with_text(read_files(spark, candidates)).drop("file_bytes")
