"""Read and write UTF-8 CSV files with headers using Spark's built-in data sources."""

import csv
import io
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.functions.numbers import is_decimal, parse_integer
from tamiz.functions.sql import with_columns, case_when, ident, quote_identifiers
from tamiz.functions.text import null_if_missing
from tamiz.operators.features import deduplicate_names
from tamiz.runtime import checkpoint, create_small_df
from tamiz.sources.catalog import replace_table
from tamiz.sources.paths import (
    CandidatePaths,
    find_first_existing_path,
    get_overwrite_writer,
    write_lines,
)
from tamiz.sources.tables import Columns, to_ddl

# Escape quotes by doubling them, as other tools expect; Spark defaults to a backslash.
_DIALECT = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"'}

# Multiline CSV files aren't splittable, so each must be small enough for a single task.
_RECORDS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers, overwriting previous output. Whitespace and newlines in values are preserved."""
    get_overwrite_writer(df, path).options(
        **_DIALECT,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=_RECORDS_PER_FILE,
    ).csv(path)


def write_indicator_csv(
    df: DataFrame, names_col: str, indicators: Sequence[str], path: str
) -> None:
    """Write numeric columns as CSV, multi-hot encoding the set in ``names_col`` as one 0/1 column per indicator.

    Each line is built from the sparse positions of its active indicators, so the query plan is the same for any number
    of indicators. The expanded column list is only needed for each file's header.
    """
    numeric_cols = [name for name in df.columns if name != names_col]
    header_buffer = io.StringIO()
    csv.writer(header_buffer).writerow(
        [*numeric_cols, *deduplicate_names(indicators, numeric_cols)]
    )
    header = header_buffer.getvalue().removesuffix("\r\n")

    vocabulary = F.from_json(F.lit(json.dumps(list(indicators))), "array<string>")
    active_positions = F.sort_array(
        F.array_remove(
            F.transform(names_col, lambda name: F.array_position(vocabulary, name)), 0
        )
    )
    segments_expr = "transform(_ones, (one, i) -> repeat(',0', int(one - coalesce(get(_ones, i - 1), 0) - 1)) || ',1')"
    flags_expr = f"concat_ws('', {segments_expr}) || repeat(',0', int({len(indicators)} - coalesce(array_max(_ones), 0)))"
    numeric_fields = ", ".join(
        f"coalesce(string({name}), '')" for name in quote_identifiers(numeric_cols)
    )
    is_first_in_partition = F.monotonically_increasing_id() % (1 << 33) == 0
    line = F.concat_ws(
        "\n",
        F.when(is_first_in_partition, header),
        F.expr(f"concat_ws(',', {numeric_fields}) || {flags_expr}"),
    )
    header_df = create_small_df(df.sparkSession, [(header,)], "line string")
    write_lines(
        (
            header_df
            if df.isEmpty()
            else df.withColumn("_ones", active_positions).select(line)
        ),
        path,
        "csv",
    )


def has_multiline_records(spark: SparkSession, candidates: CandidatePaths) -> bool:
    """Return whether any quoted value spans lines, using one parallel scan for lines with unbalanced quotes."""
    lines_df = spark.read.text(find_first_existing_path(spark, candidates))
    return not lines_df.filter("""regexp_count(value, '"') % 2 = 1""").isEmpty()


def read_header(spark: SparkSession, candidates: CandidatePaths) -> list[str]:
    """Return the column names from the header of one of the files."""
    return (
        spark.read.options(**_DIALECT, multiLine=True)
        .csv(find_first_existing_path(spark, candidates))
        .columns
    )


def read_csv(
    spark: SparkSession,
    candidates: CandidatePaths,
    columns: Columns | None = None,
    multiline: bool = True,
    check_header: bool = False,
) -> DataFrame:
    """Read CSV from the first existing candidate path, converting common missing-value markers to null.

    ``columns`` are matched by position, and a value that can't be cast fails the read. If omitted, names come from the
    header and types are inferred in an extra full scan. If no value contains a newline, ``multiline=False`` lets Spark
    split large files. With ``check_header``, the read fails if a file's header doesn't match the schema.
    """
    path = find_first_existing_path(spark, candidates)
    reader = spark.read.options(
        **_DIALECT, multiLine=multiline, mode="FAILFAST", enforceSchema=not check_header
    )
    if columns is None:
        raw_df = reader.csv(path)
        raw_df = raw_df.toDF(
            *(
                f"Unnamed: {i}" if name == f"_c{i}" else name
                for i, name in enumerate(raw_df.columns)
            )
        )
    else:
        raw_df = reader.schema(to_ddl(dict.fromkeys(columns, "string"))).csv(path)
    raw_df = with_columns(
        raw_df, {name: null_if_missing(ident(name)) for name in raw_df.columns}
    )
    if columns is None:
        columns = dict(
            zip(
                raw_df.columns,
                raw_df.selectExpr(
                    *map(narrowest_type, quote_identifiers(raw_df.columns))
                ).first(),
            )
        )
    return raw_df.selectExpr(
        *(f"CAST({ident(name)} AS {sql_type})" for name, sql_type in columns.items())
    )


def reload_from_csv(
    spark: SparkSession, candidates: CandidatePaths, table: str, key_cols: Sequence[str]
) -> DataFrame:
    """Overwrite a catalog table from CSV, matching columns by position. An invalid value or key leaves it unchanged."""
    source_df = checkpoint(read_csv(spark, candidates, dict(spark.table(table).dtypes)))
    return replace_table(source_df, table, key_cols)


def narrowest_type(text: str) -> str:
    """Build a SQL aggregate inferring the narrowest type: ``bigint``, ``double`` (also if all null) or ``string``."""
    type_ranks = [
        (f"{text} IS NULL", "NULL"),
        (f"{parse_integer(text)} IS NOT NULL", "0"),
        (is_decimal(text), "1"),
    ]
    return f"array('bigint', 'double', 'string')[coalesce(max({case_when(type_ranks, '2')}), 1)]"
