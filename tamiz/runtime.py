"""Runtime utilities for jobs: shared storage, checkpointing and bounded transfers to the driver."""

import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tamiz.sources.paths import resolve_hadoop_path

K = TypeVar("K")
T = TypeVar("T")

# Materializes a DataFrame and returns one backed by the stored result.
Materializer = Callable[[DataFrame], DataFrame]

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting it as the checkpoint directory if none is set.

    Clusters must configure ``spark.checkpoint.dir``. Only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="tamiz-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path for a run under the shared directory."""
    return f"{ensure_shared_folder(spark)}/tamiz/{name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    ensure_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames as temporary Parquet tables in the shared directory.

    Unlike checkpoints, these tables are compressed, support column pruning, and keep size estimates from compounding
    in loops. They are deleted when the context exits, so checkpoint any result that is needed afterwards.
    """
    scratch_dir = new_run_folder(spark, "scratch")

    def materialize(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize
    finally:
        fs, scratch_path = resolve_hadoop_path(spark, scratch_dir)
        fs.delete(scratch_path, True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` until the context exits. Lineage is preserved, so lost blocks can be recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def partition_count(df: DataFrame) -> int:
    """Return the number of partitions of a scan or checkpoint. This executes any shuffles in the plan."""
    return df.rdd.getNumPartitions()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle during expensive per-row work. Large scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if 4 * partition_count(df) <= parallelism else df


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as rules or column names. Raise ``ValueError`` if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Found more than {max_rows:,} {description}")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model coefficients, without starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, actions: Mapping[K, Callable[[], T]], threads: int = 8
) -> dict[K, T]:
    """Run independent Spark actions in a thread pool so that their short stages overlap."""
    with ThreadPoolExecutor(threads) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so it doesn't need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
