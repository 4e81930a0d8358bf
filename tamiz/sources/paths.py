"""Path utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# A single path, or several to try in order.
CandidatePaths = str | Sequence[str]

# File name prefixes of the data and metadata files that Spark writes.
_SPARK_OUTPUT_PREFIXES = ("part-", ".part-", "_", "._")


def as_list(candidates: CandidatePaths) -> list[str]:
    """Normalize one or more paths to a list of strings."""
    return (
        [str(path) for path in candidates]
        if isinstance(candidates, list | tuple)
        else [str(candidates)]
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a path's fully qualified URI. The catalog would resolve a relative path against the warehouse."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def find_first_existing_path(spark: SparkSession, candidates: CandidatePaths) -> str:
    """Return the first existing candidate path, or raise ``FileNotFoundError`` listing all paths tried."""
    paths = as_list(candidates)
    for path in paths:
        if exists(spark, path):
            return path
    raise FileNotFoundError(f"None of these locations exists: {', '.join(paths)}")


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def get_overwrite_writer(df: DataFrame, directory: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raise ``FileExistsError`` if ``directory`` holds anything but Spark output."""
    if unexpected_files := [
        name
        for name in list_directory(df.sparkSession, directory)
        if not name.startswith(_SPARK_OUTPUT_PREFIXES)
    ]:
        raise FileExistsError(
            f"{directory} holds {unexpected_files[0]}, which is not earlier output; choose another location"
        )
    return df.write.mode("overwrite")


def write_lines(df: DataFrame, directory: str, extension: str) -> None:
    """Write a single string column verbatim to part files with the given ``extension``, overwriting previous output."""
    get_overwrite_writer(df, directory).text(directory)
    for name in list_directory(df.sparkSession, directory):
        if name.startswith("part-") and name.endswith(".txt"):
            fs, part_path = resolve_hadoop_path(df.sparkSession, f"{directory}/{name}")
            fs.rename(
                part_path,
                resolve_hadoop_path(
                    df.sparkSession,
                    f"{directory}/{name.removesuffix('txt')}{extension}",
                )[1],
            )


def ensure_directory(spark: SparkSession, directory: str) -> None:
    """Create a directory if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, True).close()


def compute_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the path, size and modification time of every data file under ``paths`` to detect changes.

    Directory timestamps are ignored: they change when a directory is touched, and object stores don't track them.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files_df.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]


def find_empty_files(spark: SparkSession, directory: str) -> dict[str, int]:
    """Map the names of non-hidden, zero-byte files, which Spark's readers skip, to modification times in epoch ms."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    empty_files = (
        status
        for status in fs.listStatus(hadoop_path)
        if not status.getLen() and status.isFile()
    )
    mtimes = {
        status.getPath().getName(): status.getModificationTime()
        for status in empty_files
    }
    return {
        name: mtime for name, mtime in mtimes.items() if not name.startswith((".", "_"))
    }


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
