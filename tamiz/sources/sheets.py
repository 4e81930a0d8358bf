"""Load manually maintained CSV files and workbooks as input tables."""

import re

from pyspark.sql import DataFrame, SparkSession

from tamiz.operators.ordering import with_row_numbers
from tamiz.operators.selection import select_columns
from tamiz.sources.csv import has_multiline_records, read_csv, read_header
from tamiz.sources.paths import CandidatePaths
from tamiz.sources.tables import Table
from tamiz.sources.workbooks import read_workbooks


def table_from_csv(
    spark: SparkSession, table: Table, candidates: CandidatePaths
) -> DataFrame:
    """Read CSV files with the same header. Large files are split across tasks unless a value contains a newline.

    If the header has all of the table's columns, ignoring case and punctuation, they are matched by name and extra
    columns are dropped. Otherwise they are matched by position, and a known name in the wrong position is an error.
    """
    header = read_header(spark, candidates)
    normalized_names = [
        re.sub(r"\W+", "_", source_col.lower()).strip("_") for source_col in header
    ]
    missing_cols = [name for name in table.columns if name not in normalized_names]
    if missing_cols:
        in_order = all(
            name == column or name not in table.columns
            for name, column in zip(normalized_names, table.columns)
        )
        if len(normalized_names) != len(table.columns) or not in_order:
            raise ValueError(
                f"The header lacks {', '.join(missing_cols)}, and doesn't follow the order of {table.name}"
            )
        normalized_names = list(table.columns)
    column_mapping = {
        name: header[normalized_names.index(name)] for name in table.columns
    }
    source_types = dict.fromkeys(header, "string") | {
        source_col: table.columns[name] for name, source_col in column_mapping.items()
    }
    df = read_csv(
        spark,
        candidates,
        source_types,
        has_multiline_records(spark, candidates),
        check_header=not missing_cols,
    )
    return select_columns(df, list(column_mapping.values())).toDF(*column_mapping)


def table_from_workbooks(
    spark: SparkSession, table: Table, candidates: CandidatePaths
) -> DataFrame:
    """Read workbooks whose headers match the table's columns. Raise ``ValueError`` if any is unreadable.

    If the table has a position column, it is filled with row numbers ordered by file path and sheet row.
    """
    df, rejects_df = read_workbooks(spark, candidates, table.content)
    if first_reject := rejects_df.first():
        raise ValueError(f"Can't read {first_reject.file_id}: {first_reject.reason}")
    if table.position:
        df = with_row_numbers(df, ["file_id", "sheet_row"], table.position)
    return select_columns(df, list(table.columns))
