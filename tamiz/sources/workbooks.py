"""Excel (.xlsx) reader. Files are parsed on the executors, then cells are cast with Spark SQL expressions."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tamiz.functions.numbers import parse_decimal, truncate_to_long
from tamiz.functions.sql import case_when, map_lookup, aliased_columns
from tamiz.runtime import checkpoint, pickle_module_by_value
from tamiz.sources.delimited import ParseResult
from tamiz.sources.files import read_files
from tamiz.sources.paths import CandidatePaths
from tamiz.sources.tables import Columns

pickle_module_by_value(__name__)

# Each cell is encoded as a one-letter type prefix followed by its raw text.
_TEXT, _NUMBER, _BOOLEAN = "t", "n", "b"

# Exceptions that a corrupt archive or a broken workbook relationship can raise.
_WORKBOOK_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Characters that XML can't represent are stored as escapes such as _x000D_.
_ESCAPE_PATTERN = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")

_ROWS_PER_BATCH = 10_000


def read_workbooks(
    spark: SparkSession, candidates: CandidatePaths, columns: Columns
) -> ParseResult:
    """Apply ``parse_workbooks`` to the first candidate file or directory that exists."""
    return parse_workbooks(read_files(spark, candidates), columns)


def parse_workbooks(files_df: DataFrame, columns: Columns) -> ParseResult:
    """Parse each workbook's first sheet, matching columns by name against the header in row 1.

    Returns one record per non-empty data row, numbered by ``sheet_row``. Missing columns and cells that can't be cast
    to the column type are null. Unreadable files are reported separately.
    """
    schema = f"file_id {dict(files_df.dtypes)['file_id']}, sheet_row int, cells array<string>, reason string"
    parse_batches = partial(_parse_workbook_batches, names=list(columns))
    parsed_df = checkpoint(
        files_df.select("file_id", "file_bytes").mapInArrow(parse_batches, schema)
    )
    casts = {
        name: _build_cast_expr(f"cells[{index}]", sql_type)
        for index, (name, sql_type) in enumerate(columns.items())
    }
    return ParseResult(
        parsed_df.filter("reason IS NULL").select(
            "file_id", "sheet_row", *aliased_columns(casts)
        ),
        parsed_df.filter("reason IS NOT NULL").select("file_id", "reason"),
    )


def _build_cast_expr(cell: str, sql_type: str) -> str:
    text = f"substr({cell}, 2)"
    is_number = f"startswith({cell}, '{_NUMBER}')"
    number = f"if({is_number}, {parse_decimal(text)}, NULL)"
    boolean = case_when(
        [(is_number, map_lookup(f"try_cast({text} AS double)", {1: True, 0: False}))],
        map_lookup(f"lower({text})", {"true": True, "false": False}),
    )
    casts_by_type = {
        "string": text,
        "double": number,
        "bigint": truncate_to_long(number),
        "boolean": boolean,
    }
    if sql_type not in casts_by_type:
        raise ValueError(
            f"Workbook columns can be {', '.join(casts_by_type)}, but not {sql_type}"
        )
    return casts_by_type[sql_type]


def _parse_workbook_batches(
    batches: Iterator[pa.RecordBatch], names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fields = [
            ("sheet_row", pa.int32()),
            ("cells", pa.list_(pa.string())),
            ("reason", pa.string()),
        ]
        schema = pa.schema([batch.schema.field("file_id"), *fields])
        rows = []
        for file_id, content in zip(batch["file_id"].to_pylist(), batch["file_bytes"]):
            try:
                records = list(_iter_records(content.as_py(), names))
            except _WORKBOOK_READ_ERRORS as error:
                rows.append(
                    {"file_id": file_id, "reason": f"{type(error).__name__}: {error}"}
                )
            else:
                rows += [
                    {"file_id": file_id, "sheet_row": row_number, "cells": cells}
                    for row_number, cells in records
                ]
            if len(rows) >= _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_records(
    content: bytes, names: Sequence[str]
) -> Iterator[tuple[int, list[str | None]]]:
    """Yield ``(row_number, cells)`` for each non-empty data row, with cells in the order of ``names``."""
    col_numbers: list[int | None] = [None] * len(names)
    for row_number, cells in _iter_sheet_rows(content):
        if row_number == 1:
            first_col_by_name = {
                cell[1:]: col_number
                for col_number, cell in sorted(cells.items(), reverse=True)
            }
            col_numbers = [first_col_by_name.get(name) for name in names]
        elif cells:
            yield row_number, [cells.get(col_number) for col_number in col_numbers]


def _iter_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Stream the first sheet row by row, yielding each row number and its non-empty cells keyed by column number."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_path, shared_strings = _read_workbook_parts(archive)
        row_number = 0
        for _, row in ElementTree.iterparse(archive.open(sheet_path)):
            if not row.tag.endswith("}row"):
                continue
            row_number, col_number, cells = int(row.get("r", row_number + 1)), 0, {}
            for element in row:
                col_number = (
                    _parse_column_number(element.get("r", "")) or col_number + 1
                )
                if cell := _parse_cell(
                    element, row.tag.removesuffix("row"), shared_strings
                ):
                    cells[col_number] = cell
            yield row_number, cells
            row.clear()


def _read_workbook_parts(archive: zipfile.ZipFile) -> tuple[str, list[str]]:
    """Return the archive path of the first sheet in workbook order, along with the shared strings table."""
    first_sheet = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(
        "{*}sheets/{*}sheet"
    )[0]
    (rel_id,) = (value for name, value in first_sheet.items() if name.endswith("}id"))
    paths_by_id, shared_strings = {}, []
    for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        path = paths_by_id[rel.get("Id")] = posixpath.normpath(
            posixpath.join("/xl", rel.attrib["Target"])
        )[1:]
        if rel.attrib["Type"].endswith("/sharedStrings"):
            string_table = ElementTree.fromstring(archive.read(path))
            shared_strings = [
                _extract_text(item, item.tag.removesuffix("si"))
                for item in string_table
            ]
    return paths_by_id[rel_id], shared_strings


def _parse_cell(
    element: ElementTree.Element, namespace: str, shared_strings: Sequence[str]
) -> str | None:
    cell_type = element.get("t", "n")
    value = element.findtext(f"{namespace}v")
    if cell_type == "inlineStr":
        value = "".join(
            _extract_text(item, namespace) for item in element.findall(f"{namespace}is")
        )
    elif cell_type == "s" and value:
        value = shared_strings[int(value)]
    if not value or cell_type == "e":
        return None
    if cell_type == "b":
        return _BOOLEAN + ("true" if value in ("1", "true") else "false")
    return (_NUMBER if cell_type == "n" else _TEXT) + value


def _extract_text(item: ElementTree.Element, namespace: str) -> str:
    """Concatenate and unescape a string item's plain text and rich text runs, skipping phonetic runs."""
    text = "".join(
        node.findtext(f"{namespace}t", "")
        for node in [item, *item.findall(f"{namespace}r")]
    )
    return (
        _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _parse_column_number(cell_ref: str) -> int:
    col_number = 0
    for letter in cell_ref.rstrip("0123456789"):
        col_number = 26 * col_number + ord(letter) - ord("A") + 1
    return col_number
