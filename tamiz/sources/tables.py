"""Parquet input tables with declared schemas."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions.sql import ident
from tamiz.session import configure_wide_table_codegen
from tamiz.sources.paths import CandidatePaths, as_list, find_first_existing_path

# Ordered mapping of column names to SQL types.
Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    """Format columns as a DDL schema string."""
    return ", ".join(f"{ident(name)} {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True)
class Table:
    """An input table and its expected schema. ``position`` names a column that only records source row order."""

    name: str
    columns: Columns
    position: str | None = None

    @property
    def content(self) -> dict[str, str]:
        """All columns except the position column."""
        return {
            name: sql_type
            for name, sql_type in self.columns.items()
            if name != self.position
        }

    def of_type(self, *sql_types: str) -> list[str]:
        """Return the names of the columns with the given types, in schema order."""
        return [
            name for name, sql_type in self.columns.items() if sql_type in sql_types
        ]

    def locate(self, spark: SparkSession, data_dir: CandidatePaths) -> str:
        """Return the path of ``<name>.parquet`` or ``<name>`` in the first data directory that contains either."""
        directories = (directory.rstrip("/") for directory in as_list(data_dir))
        return find_first_existing_path(
            spark,
            [
                f"{directory}/{self.name}{suffix}"
                for directory in directories
                for suffix in (".parquet", "")
            ],
        )

    def read(self, spark: SparkSession, data_dir: CandidatePaths) -> DataFrame:
        """Read only the declared columns, cast to their types. Raise ``ValueError`` listing any missing columns."""
        configure_wide_table_codegen(spark)
        path = self.locate(spark, data_dir)
        df = spark.read.parquet(path)
        if df.dtypes == list(self.columns.items()):
            return df
        if missing_cols := [name for name in self.columns if name not in df.columns]:
            raise ValueError(
                f"Table {self.name} at {path} lacks the columns: {', '.join(missing_cols)}"
            )
        return df.selectExpr(
            *(
                f"CAST({ident(name)} AS {sql_type})"
                for name, sql_type in self.columns.items()
            )
        )
