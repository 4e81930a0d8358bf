"""Parse JSON documents that contain an array of records."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tamiz.functions.sql import (
    with_columns,
    ident,
    quote_identifiers,
    literal,
    aliased_columns,
)
from tamiz.operators.reshape import evaluate_once

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def explode_json_array(
    df: DataFrame, json_col: str, array_path: str, fields: Mapping[str, str]
) -> DataFrame:
    """Explode the JSON array at the dotted ``array_path`` into rows, keeping the other columns of ``df``.

    ``fields`` maps output columns to dotted paths within an element. Values are returned as strings so that callers can
    distinguish missing values from type mismatches. A document without the array produces no rows. Malformed JSON
    produces a single row with ``is_valid`` set to false.
    """
    # Spark stops parsing after the first complete value. Wrap the document in an envelope that must be parsed to the
    # end, to detect both truncated documents and trailing text.
    envelope_expr = (
        f"""concat('{{"documents": [', {ident(json_col)}, '], "complete": true}}')"""
    )
    schema = f"documents array<{_build_struct_type([array_path], 'array<string>')}>, complete boolean"
    passthrough_cols = quote_identifiers(
        name for name in df.columns if name != json_col
    )
    parsed_df = evaluate_once(
        df,
        f"from_json({envelope_expr}, {literal(schema)}, {_STRICT_JSON_OPTIONS})",
        "_parsed",
    )
    parsed_df = with_columns(
        parsed_df,
        is_valid="_parsed.complete IS TRUE AND coalesce(array_size(_parsed.documents), 1) = 1",
    )
    elements_expr = (
        f"if(is_valid, {_path('get(_parsed.documents, 0)', array_path)}, NULL)"
    )
    exploded_df = parsed_df.selectExpr(
        *passthrough_cols,
        "is_valid",
        f"posexplode_outer({elements_expr}) AS (_position, _element)",
    )
    exploded_df = exploded_df.filter("_position IS NOT NULL OR NOT is_valid")
    record_expr = f"from_json(_element, {literal(_build_struct_type(fields.values(), 'string'))}, {_STRICT_JSON_OPTIONS})"
    # Only parse objects; Spark would also accept an array containing a single object as a record.
    exploded_df = with_columns(
        exploded_df, _record=f"if(startswith(_element, '{{'), {record_expr}, NULL)"
    )
    return exploded_df.select(
        *passthrough_cols,
        "is_valid",
        *aliased_columns(
            {name: _path("_record", path) for name, path in fields.items()}
        ),
    )


def _path(root: str, dotted_path: str) -> str:
    return ".".join([root, *quote_identifiers(dotted_path.split("."))])


def _build_struct_type(paths: Iterable[str], leaf_type: str) -> str:
    """Build the DDL for a nested struct with a ``leaf_type`` field at each dotted path."""
    children: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        children.setdefault(name, []).extend([subpath] if subpath else [])
    fields = (
        f"{ident(name)}: {_build_struct_type(subpaths, leaf_type) if subpaths else leaf_type}"
        for name, subpaths in children.items()
    )
    return f"struct<{', '.join(fields)}>"
