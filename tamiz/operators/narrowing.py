"""Column packing for wide rows, to reduce shuffle size when whole rows are shuffled only to find duplicates.

Spark uses eight bytes per field of a shuffled row, even for a boolean or a single digit, plus padded storage for
strings. Packing these fields into one delimited string takes far less space. Nothing is hashed or truncated: two
packed rows are equal if and only if the original rows are equal, and the values can be recovered.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tamiz.functions.sql import ident, quote_identifiers, literal, aliased_columns
from tamiz.operators.reshape import evaluate_once

# Fractional types are excluded because their string form can be much larger than their binary form.
_PACKABLE_TYPES = ("string", "boolean", "tinyint", "smallint", "int", "bigint")

# Control characters, which are rare in text. A lone escape encodes null; otherwise it prefixes a hex-encoded string.
_SEPARATOR = literal("\x1f")
_ESCAPE = literal("\x1b")


def packable_columns(df: DataFrame) -> list[str]:
    """Return the names of the string, boolean and integer columns, in schema order."""
    return [name for name, sql_type in df.dtypes if sql_type in _PACKABLE_TYPES]


def pack_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Replace the packable columns, except those in ``keep``, with a single string column ``_cells``."""
    dtypes = dict(df.dtypes)
    packed_cols = [name for name in packable_columns(df) if name not in keep]
    if not packed_cols:
        return df
    encoded_fields = ", ".join(
        f"coalesce({_encode_field(ident(name), dtypes[name])}, {_ESCAPE})"
        for name in packed_cols
    )
    passthrough_cols = [name for name in df.columns if name not in packed_cols]
    return df.select(
        *quote_identifiers(passthrough_cols),
        *aliased_columns(_cells=f"concat_ws({_SEPARATOR}, {encoded_fields})"),
    )


def unpack_columns(packed_df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Reverse ``pack_columns``. ``dtypes`` maps the original column names to their types, in schema order."""
    packed_cols = [name for name in dtypes if name not in packed_df.columns]
    decoded_fields = {
        name: _decode_field(f"_fields[{index}]", dtypes[name])
        for index, name in enumerate(packed_cols)
    }
    split_df = (
        evaluate_once(packed_df, f"split(_cells, {_SEPARATOR})", "_fields")
        if packed_cols
        else packed_df
    )
    return split_df.select(
        *aliased_columns(
            {name: decoded_fields.get(name, ident(name)) for name in dtypes}
        )
    )


def _encode_field(field: str, sql_type: str) -> str:
    if sql_type != "string":
        return f"string(bigint({field}))"
    is_plain = f"is_valid_utf8({field}) AND NOT contains({field}, {_SEPARATOR}) AND NOT startswith({field}, {_ESCAPE})"
    return f"if({is_plain}, {field}, concat({_ESCAPE}, hex({field})))"


def _decode_field(field: str, sql_type: str) -> str:
    unescaped = f"if(startswith({field}, {_ESCAPE}), string(unhex(substr({field}, 2))), {field})"
    decoded = unescaped if sql_type == "string" else f"CAST({field} AS {sql_type})"
    return f"if({field} = {_ESCAPE}, NULL, {decoded})"
