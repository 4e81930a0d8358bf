"""SQL expressions that parse, validate and round numbers without raising runtime errors."""

from collections.abc import Iterable

from tamiz.functions.sql import literal
from tamiz.functions.text import matches_fully

# Validate strings against these patterns first: Spark's casts also accept padding, 'inf' and suffixes as in '180d'.
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_finite(expr: str) -> str:
    """Check that a number is neither NaN nor infinite, propagating nulls. Spark orders NaN above infinity."""
    return f"(abs(double({expr})) < double('inf'))"


def finite_or_null(expr: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(expr)}, {expr}, NULL)"


def is_decimal(text: str) -> str:
    """Check that the entire string is digits with at most one decimal point and an optional sign and exponent."""
    return matches_fully(text, _DECIMAL_PATTERN)


def parse_decimal(text: str) -> str:
    """Parse a decimal string as a finite double, returning null on failure."""
    return (
        f"if({is_decimal(text)}, {finite_or_null(f'try_cast({text} AS double)')}, NULL)"
    )


def parse_integer(text: str, sql_type: str = "bigint") -> str:
    """Parse an optionally signed integer string as ``sql_type``, returning null on failure."""
    return f"if({matches_fully(text, _INTEGER_PATTERN)}, try_cast({text} AS {sql_type}), NULL)"


def parse_as(text: str, sql_type: str) -> str:
    """Strictly parse a string as any primitive SQL type, returning null on failure."""
    if sql_type == "string":
        return text
    if sql_type in ("tinyint", "smallint", "int", "bigint"):
        return parse_integer(text, sql_type)
    if sql_type == "double":
        return parse_decimal(text)
    return f"try_cast({text} AS {sql_type})"


def truncate_to_long(expr: str) -> str:
    """Truncate a number to a 64-bit integer, returning null on overflow."""
    return f"if({expr} < {literal(2.0**63)}, try_cast({expr} AS bigint), NULL)"


def percent(count: str, total: str) -> str:
    """Return ``count`` as a percentage of ``total``, rounded half-even to two decimal places."""
    return f"double(bround(try_divide(CAST(100 * {count} AS decimal(21, 0)), CAST({total} AS decimal(19, 0))), 2))"


def linear_combination(weights: Iterable[float], terms: Iterable[str]) -> str:
    """Sum ``weight * term`` in the given order, so floating-point results are deterministic."""
    products = (
        f"{literal(float(weight))} * {term}"
        for weight, term in zip(weights, terms, strict=True)
    )
    return "(" + (" + ".join(products) or "0D") + ")"


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1 / (1 + exp(-({log_odds}))))"
