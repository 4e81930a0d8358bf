"""Parse CSV files stored as DataFrame rows using built-in Spark functions.

Spark's CSV source applies one schema to all files by position. These operators handle headers, encoding validation
and parse errors per file.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from tamiz.functions.numbers import parse_as
from tamiz.functions.sql import (
    with_columns,
    case_when,
    ident,
    quote_identifiers,
    is_in,
    literal,
    map_lookup,
    aliased_columns,
)
from tamiz.functions.text import matches_fully, null_if_missing
from tamiz.operators.reshape import evaluate_once
from tamiz.runtime import checkpoint
from tamiz.sources.csv import narrowest_type
from tamiz.sources.files import with_text
from tamiz.sources.tables import Columns

# A field counts as quoted only if it ends at its closing quote, so an unmatched quote can't consume later records.
# The quantifiers are possessive to avoid backtracking and stack overflows on long fields.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"{_QUOTED_FIELD_PATTERN}(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+"
_LINE_END_PATTERN = r"\r?\n"


class ParseResult(NamedTuple):
    """Valid, typed rows, and the rejected records and files with their ``reason``."""

    rows: DataFrame
    rejects: DataFrame


def parse_csv(
    files_df: DataFrame,
    columns: Columns,
    header_aliases: Mapping[str, str] | None = None,
    others: str | None = None,
) -> ParseResult:
    """Parse quoted CSV files into typed rows, rejecting records with the wrong field count or an invalid value.

    Fields are matched to ``columns`` by position. With ``header_aliases``, they are matched by each file's header:
    names are lowercased, spaces become underscores, and then the aliases are applied. Missing columns are null.
    Extra header columns are ignored, or kept as strings in the map column named by ``others``.
    """
    header_df = _with_header(files_df)
    if header_aliases is None:
        header_df = with_columns(
            header_df, _width=str(len(columns)), _places=f"sequence(1, {len(columns)})"
        )
    else:
        snake_case_expr = "transform(header, name -> replace(lower(name), ' ', '_'))"
        header_df = with_columns(
            header_df,
            header=f"transform({snake_case_expr}, name -> {map_lookup('name', header_aliases, 'name')})",
        )
        positions = ", ".join(
            f"int(array_position(header, {literal(name)}))" for name in columns
        )
        header_df = with_columns(
            header_df, _width="size(header)", _places=f"array({positions})"
        )

    raw_cols = {
        f"_text_{index}": f"get(fields, _places[{index}] - 1)"
        for index in range(len(columns))
    }
    output_cols = [*columns, others] if others else list(columns)
    if others:
        is_extra = f"name != '' AND NOT {is_in('name', columns)} AND array_position(header, name) = place + 1"
        extra_fields_expr = f"array_compact(transform(header, (name, place) -> if({is_extra}, (name AS a, place AS b), NULL)))"
        entries_expr = f"transform(_further, one -> (one.a, {null_if_missing('get(fields, one.b)')}))"
        header_df = with_columns(header_df, _further=extra_fields_expr)
        extra_cols = {others: f"map_from_entries({entries_expr})"}
        records_df = with_columns(
            _explode_records(header_df, "_width", "_places", "_further"),
            raw_cols | extra_cols,
        )
    else:
        records_df = with_columns(
            _explode_records(header_df, "_width", "_places"), raw_cols
        )
    records_df = with_columns(
        records_df, {raw_col: null_if_missing(raw_col) for raw_col in raw_cols}
    )
    records_df = with_columns(
        records_df,
        {
            name: parse_as(raw_col, columns[name])
            for raw_col, name in zip(raw_cols, columns)
        },
    )
    reject_rules = [
        ("NOT is_utf8", "not_utf8"),
        ("size(fields) != _width", "field_count"),
    ]
    reject_rules += [
        (f"{ident(name)} IS NULL AND {raw_col} IS NOT NULL", f"bad_{name}")
        for raw_col, name in zip(raw_cols, columns)
        if columns[name] != "string"
    ]
    records_df = with_columns(
        records_df,
        reason=case_when(
            (condition, literal(reason)) for condition, reason in reject_rules
        ),
    )
    records_df = records_df.filter("record IS NOT NULL OR NOT is_utf8").select(
        "file_id",
        *quote_identifiers(output_cols),
        "record_no",
        "reason",
        *aliased_columns(record="if(reason IS NULL, NULL, record)"),
    )
    validated_df = checkpoint(records_df)
    return ParseResult(
        validated_df.filter("reason IS NULL").select(
            "file_id", *quote_identifiers(output_cols)
        ),
        validated_df.filter("reason IS NOT NULL").select(
            "file_id", "record_no", "reason", "record"
        ),
    )


def infer_csv_schemas(files_df: DataFrame) -> DataFrame:
    """Return each file's columns with their inferred type and null count. Skip records with the wrong field count."""
    header_df = _with_header(files_df).filter("is_utf8")
    # Keep the header as record 0 so that a single aggregation covers both column names and values.
    records_df = header_df.selectExpr(
        "file_id",
        "size(header) AS _width",
        "posexplode(records) AS (record_no, record)",
    )
    records_df = _with_fields(records_df).filter("size(fields) = _width")
    cells_df = records_df.selectExpr(
        "file_id", "record_no = 0 AS is_name", "posexplode(fields) AS (ordinal, field)"
    )
    cells_df = with_columns(
        cells_df, value=f"if(is_name, NULL, {null_if_missing('field')})"
    )
    return cells_df.groupBy("file_id", "ordinal").agg(
        *aliased_columns(
            column_name="coalesce(max(field) FILTER (WHERE is_name AND field != ''), concat('Unnamed: ', ordinal))",
            inferred_type=narrowest_type("value"),
            n_rows="count(*) - 1",
            n_null="count(*) - 1 - count(value)",
        )
    )


def split_plain_lines(files_df: DataFrame, names: list[str]) -> DataFrame:
    """Split unquoted CSV files into string columns, skipping each file's first line and empty lines.

    The last column holds the rest of the line, including commas, and empty fields become null. ``problem`` flags lines
    with too few fields, and the single placeholder row emitted for each file that isn't valid UTF-8.
    """
    passthrough_cols = quote_identifiers(
        name for name in files_df.columns if name != "file_bytes"
    )
    lines_df = with_text(files_df).selectExpr(
        *passthrough_cols,
        f"posexplode_outer(split(file_text, {literal(_LINE_END_PATTERN)})) AS (line_no, line)",
    )
    lines_df = lines_df.filter("line IS NULL OR line_no > 0 AND line != ''")
    error_expr = case_when(
        [
            ("line IS NULL", "'not_utf8'"),
            (f"size(fields) < {len(names)}", "'field_count'"),
        ]
    )
    return with_columns(lines_df, fields=f"split(line, ',', {len(names)})").select(
        *passthrough_cols,
        *aliased_columns(
            {name: f"nullif(get(fields, {i}), '')" for i, name in enumerate(names)},
            problem=error_expr,
        ),
    )


def _with_header(files_df: DataFrame) -> DataFrame:
    """Add ``is_utf8``, ``records`` (the non-empty records) and ``header`` (the first record's fields)."""
    quoted_records_expr = (
        f"regexp_extract_all(file_text, {literal(_RECORD_PATTERN)}, 0)"
    )
    records_expr = f"array_remove(if(contains(file_text, '\"'), {quoted_records_expr}, split(file_text, {literal(_LINE_END_PATTERN)})), '')"
    split_df = evaluate_once(
        with_columns(with_text(files_df), is_utf8="file_text IS NOT NULL"),
        records_expr,
        "records",
    )
    return _with_fields(
        with_columns(split_df, record="get(records, 0)"), "header"
    ).drop("record")


def _explode_records(header_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per data record. A file with no data records produces one row with a null record."""
    data_records_expr = "slice(records, 2, size(records))"
    records_df = header_df.selectExpr(
        "file_id",
        "is_utf8",
        *passthrough_cols,
        f"posexplode_outer({data_records_expr}) AS (record_no, record)",
    )
    return _with_fields(with_columns(records_df, record_no="record_no + 1"))


def _with_fields(records_df: DataFrame, output_col: str = "fields") -> DataFrame:
    raw_fields_expr = (
        f"regexp_extract_all(concat(',', record), {literal(f',({_FIELD_PATTERN})')}, 1)"
    )
    unquote_expr = f"""if({matches_fully("field", _QUOTED_FIELD_PATTERN)}, replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    fields_expr = f"""if(contains(record, '"'), transform({raw_fields_expr}, field -> {unquote_expr}), split(record, ','))"""
    return evaluate_once(records_df, fields_expr, output_col)
