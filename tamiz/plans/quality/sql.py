"""DuckDB reference queries for the exact data quality checks."""

from tamiz.plans.sql_fragments import null_if_nan
from tamiz.plans.tables import STUDY_TABLES
from tamiz.sources.tables import Table


def _nan_to_null_expr(col_name: str, sql_type: str) -> str:
    return null_if_nan(col_name) if sql_type == "double" else col_name


def _duplicate_and_missing_counts_query(table: Table) -> str:
    column_exprs = {
        name: _nan_to_null_expr(name, sql_type)
        for name, sql_type in table.content.items()
    }
    null_count_expr = " + ".join(
        f"CAST({expr} IS NULL AS INTEGER)" for expr in column_exprs.values()
    )
    return f"""
SELECT '{table.name}' AS table_name, count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {", ".join(column_exprs.values())} FROM {table.name}))
           AS n_duplicates,
       CAST(coalesce(sum({null_count_expr}), 0) AS BIGINT) AS n_missing_cells, count(*) FILTER ({null_count_expr} > 0) AS n_incomplete_rows
FROM {table.name}"""


DUPLICATE_AND_MISSING_COUNTS = "\nUNION ALL ".join(
    map(_duplicate_and_missing_counts_query, STUDY_TABLES)
)

TABLE_PROFILES = "\nUNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{name}' AS column_name, {ordinal} AS ordinal, '{sql_type}' AS data_type,
       count(*) AS n_rows, count({_nan_to_null_expr(name, sql_type)}) AS n_filled FROM {table.name}"""
    for table in STUDY_TABLES
    for ordinal, (name, sql_type) in enumerate(table.columns.items(), 1)
)
