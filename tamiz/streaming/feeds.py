"""Read input tables as file streams and process all available data in micro-batches."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions.sql import with_columns, quote_identifiers, aliased_columns
from tamiz.sources.outputs import JobOutput
from tamiz.sources.paths import (
    CandidatePaths,
    list_directory,
    is_directory,
    get_overwrite_writer,
    touch,
)
from tamiz.sources.tables import Table, to_ddl

# Split a backlog into roughly this many micro-batches so that progress is checkpointed incrementally.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 2_000

# A row's source file name, hex-encoded so it is safe to use as a directory name.
_FILE_KEY = "hex(_metadata.file_name)"

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def stream_table(
    table: Table, data_dir: CandidatePaths, output: JobOutput
) -> DataFrame:
    """Read a table as a file stream with its declared schema.

    A directory is streamed in place, so later runs pick up new files. Micro-batches consume whole files, so if the
    first run finds only one file (standalone or in a directory), it is split once into several files under the job's
    output, preserving the rows and their order.
    """
    spark = output.spark
    source_df = table.read(spark, data_dir)
    location = table.locate(spark, data_dir)
    is_dir = is_directory(spark, location)
    files = source_df.inputFiles()

    def read_stream(path: str, num_backlog_files: int) -> DataFrame:
        max_files = min(
            max(math.ceil(num_backlog_files / BACKLOG_BATCHES), 1), MAX_FILES_PER_BATCH
        )
        return (
            spark.readStream.schema(to_ddl(table.columns))
            .option("maxFilesPerTrigger", max_files)
            .parquet(path)
        )

    def split_single_file() -> None:
        if len(files) == 1:
            file_key = files[0].rpartition("/")[2].encode().hex().upper()
            split_dir = output.path(f"backlog/{file_key}")
            rows_per_file = math.ceil(source_df.count() / BACKLOG_BATCHES)
            get_overwrite_writer(source_df, split_dir).option(
                "maxRecordsPerFile", rows_per_file
            ).parquet(split_dir)
            touch(spark, output.path(f"backlog/_cut/{file_key}"))

    if not is_dir:
        output.bind_inputs([table], data_dir)
    output.once("backlog", split_single_file)
    file_key = next(iter(list_directory(spark, output.path("backlog/_cut"))), None)
    if file_key is None:
        return read_stream(location, len(files))
    backlog_df = read_stream(
        output.path(f"backlog/{file_key}"),
        len(output.read(f"backlog/{file_key}").inputFiles()),
    )
    return (
        backlog_df.union(
            read_stream(location, len(files)).filter(f"{_FILE_KEY} != '{file_key}'")
        )
        if is_dir
        else backlog_df
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. State is never evicted.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas partial aggregation combines them before
    the shuffle. ``current_timestamp()`` is constant within a batch, even on replay, so it distinguishes new rows from
    those already seen.
    """
    grouped = with_columns(stream_df, _batch_time="current_timestamp()").groupBy(
        *quote_identifiers(stream_df.columns)
    )
    return (
        grouped.agg(*aliased_columns(_is_new="min(_batch_time) = max(_batch_time)"))
        .filter("_is_new")
        .drop("_is_new")
    )


def process_available_batches(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], object],
    output: JobOutput,
) -> None:
    """Call ``handle_batch`` on each available micro-batch, checkpointing progress under the job's output.

    On restart, an uncommitted batch is replayed with the same ID and rows, so the handler must be idempotent.
    """
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(handle_batch)
        .trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        query = writer.option("checkpointLocation", output.path("_stream")).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily use the RocksDB state store unless one is configured; the default keeps state on the JVM heap."""
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
