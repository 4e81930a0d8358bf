"""Spark catalog tables. Parquet doesn't enforce primary keys, so loads validate them first. Assumes a single writer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions.sql import (
    all_not_null,
    all_of,
    ident,
    quote_identifiers,
    literal,
    aliased_columns,
)
from tamiz.operators.selection import select_columns
from tamiz.sources.paths import ensure_directory, qualify_path
from tamiz.sources.tables import Columns, to_ddl


class KeyViolation(ValueError):
    """Raised when a key is null, is duplicated or already exists with different values."""


def create_table(
    spark: SparkSession,
    schema: str,
    name: str,
    columns: Columns,
    schema_dir: str,
    layout: str = "",
) -> str:
    """Create a schema at ``schema_dir`` and a Parquet table in it if missing. Return the qualified table name."""
    schema_dir = qualify_path(spark, schema_dir)
    table = f"{ident(schema)}.{ident(name)}"
    location = f"{schema_dir}/{name}"
    ensure_directory(spark, location)
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {ident(schema)} LOCATION {literal(schema_dir)}"
    )
    storage_clause = f"USING parquet {layout} LOCATION {literal(location)}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({to_ddl(columns)}) {storage_clause}"
    )
    spark.catalog.refreshTable(table)
    return table


def check_keys(df: DataFrame, key_cols: Sequence[str], description: str) -> None:
    """Raise ``KeyViolation`` unless every row has a unique, non-null key."""
    key_counts_df = df.groupBy(*quote_identifiers(key_cols)).agg(
        *aliased_columns(copies="count(*)")
    )
    violation = key_counts_df.filter(
        f"copies > 1 OR NOT {all_not_null(key_cols)}"
    ).first()
    if violation is not None:
        raise KeyViolation(
            f"Null or repeated key in {description}: {violation.asDict()}"
        )


def append_table(df: DataFrame, table: str, key_cols: Sequence[str] = ()) -> DataFrame:
    """Append rows and return the updated table.

    With ``key_cols``, nothing is written if any key is null, is duplicated or already exists with different values.
    Rows identical to existing ones are skipped, so the load is idempotent and safe to retry after a partial write.
    """
    target_df = df.sparkSession.table(table)
    source_df = select_columns(df, target_df.columns)
    if key_cols:
        check_keys(source_df, key_cols, f"the rows for {table}")
        if not target_df.isEmpty():
            source_df = _filter_new_rows(source_df, target_df, key_cols, table)
    source_df.write.insertInto(table)
    return df.sparkSession.table(table)


def replace_table(df: DataFrame, table: str, key_cols: Sequence[str] = ()) -> DataFrame:
    """Overwrite a table after validating ``key_cols``, if given, and return the updated table."""
    source_df = select_columns(df, df.sparkSession.table(table).columns)
    if key_cols:
        check_keys(source_df, key_cols, f"the rows for {table}")
    source_df.write.insertInto(table, overwrite=True)
    return df.sparkSession.table(table)


def _filter_new_rows(
    source_df: DataFrame, target_df: DataFrame, key_cols: Sequence[str], table: str
) -> DataFrame:
    joined_df = source_df.join(
        target_df.selectExpr(*quote_identifiers(key_cols), "struct(*) AS _stored"),
        list(key_cols),
        "left",
    )
    is_identical = all_of(
        f"{column} <=> _stored.{column}"
        for column in quote_identifiers(source_df.columns)
    )
    conflict = (
        joined_df.filter(f"_stored IS NOT NULL AND NOT {is_identical}")
        .select(*quote_identifiers(key_cols))
        .first()
    )
    if conflict is not None:
        raise KeyViolation(
            f"{table} already holds a different row for {conflict.asDict()}"
        )
    return select_columns(joined_df.filter("_stored IS NULL"), source_df.columns)
