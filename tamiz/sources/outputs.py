"""Manage a job run's output directory: tables, reports and progress markers."""

import hashlib
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions.sql import quote_identifiers, column_list_sql
from tamiz.runtime import run_concurrently, new_run_folder, partition_count
from tamiz.sources.catalog import create_table
from tamiz.sources.paths import (
    CandidatePaths,
    list_directory,
    exists,
    compute_fingerprint,
    qualify_path,
    get_overwrite_writer,
    touch,
)
from tamiz.sources.tables import Columns, Table

log = logging.getLogger(__name__)

# A DataFrame, or a callable that builds one. Callables allow reports to be built concurrently as well.
Report = DataFrame | Callable[[], DataFrame]

_CHECKPOINT_DIR = "_progress"
_INPUTS_MARKER = "inputs-"


class JobOutput:
    """The outputs of a job run, stored in ``output_dir`` or, by default, a new path under the shared directory."""

    def __init__(
        self, spark: SparkSession, job: str, output_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = qualify_path(spark, str(output_dir or new_run_folder(spark, job)))
        log.info("%s writes to %s", job, self.folder)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def next_version(self, name: str) -> str:
        """Return the next numbered path for a versioned output, such as a model."""
        existing_versions = [
            int(version)
            for version in list_directory(self.spark, self.path(name))
            if version.isdigit()
        ]
        return self.path(f"{name}/{max(existing_versions, default=0) + 1}")

    def read(self, name: str) -> DataFrame:
        """Read a previously written Parquet table."""
        return self.spark.read.parquet(self.path(name))

    def write(self, name: str, report: Report) -> DataFrame:
        """Write or overwrite a Parquet table and return a DataFrame backed by the written files."""
        df = report if isinstance(report, DataFrame) else report()
        get_overwrite_writer(df, self.path(name)).parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_all(self, reports: Mapping[str, Report]) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        return run_concurrently(
            self.spark,
            {
                name: partial(self.write, name, report)
                for name, report in reports.items()
            },
        )

    def table(self, schema: str, name: str, columns: Columns, layout: str = "") -> str:
        """Create a catalog table in the output directory if it doesn't exist, and return its qualified name.

        The schema name is suffixed with a hash of the output path, so runs in different directories don't share tables.
        """
        run_schema = f"{schema}_{hashlib.sha256(self.folder.encode()).hexdigest()[:12]}"
        return create_table(
            self.spark, run_schema, name, columns, self.path(schema), layout
        )

    def bucketed(self, name: str, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Write ``df`` once to a table bucketed and sorted by ``key_cols``, so joins on those keys don't shuffle it."""
        n_buckets = partition_count(df) or 1
        name = f"{name}_in_{n_buckets}"
        by_clause = f"BY ({column_list_sql(key_cols)})"
        table = self.table(
            "lookup",
            name,
            dict(df.dtypes),
            f"CLUSTERED {by_clause} SORTED {by_clause} INTO {n_buckets} BUCKETS",
        )
        self.once(
            name,
            lambda: df.repartition(
                n_buckets, *quote_identifiers(key_cols)
            ).write.insertInto(table, overwrite=True),
        )
        return self.spark.table(table)

    def bind_inputs(
        self, tables: Sequence[Table], data_dir: CandidatePaths
    ) -> "JobOutput":
        """Record or verify the input fingerprint, so that stages completed on different data are never reused."""
        marker = _INPUTS_MARKER + compute_fingerprint(
            self.spark, [table.locate(self.spark, data_dir) for table in tables]
        )
        existing_markers = [
            name
            for name in list_directory(self.spark, self.path(_CHECKPOINT_DIR))
            if name.startswith(_INPUTS_MARKER)
        ]
        if not existing_markers:
            touch(self.spark, self.path(f"{_CHECKPOINT_DIR}/{marker}"))
        elif existing_markers != [marker]:
            raise ValueError(
                f"{self.folder} holds a run over other inputs; give this run a folder of its own"
            )
        return self

    def once(self, stage: str, action: Callable[[], object]) -> None:
        """Run a stage unless its completion marker exists. An interrupted stage is rerun from the start."""
        marker = self.path(f"{_CHECKPOINT_DIR}/finished-{stage}")
        if exists(self.spark, marker):
            log.info("Stage %s is already finished", stage)
            return
        action()
        touch(self.spark, marker)

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Build and write a table unless its stage is already complete, then return the stored table."""
        self.once(name, partial(self.write, name, build))
        return self.read(name)
